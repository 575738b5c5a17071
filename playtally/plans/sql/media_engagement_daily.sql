-- Rates are rounded in whole numbers, so that halves go up exactly.
-- uses: stored_events
SELECT event_date, media_id,
       CASE WHEN bool_or(is_play)
            THEN count(DISTINCT visitor_id) FILTER (is_play) END AS unique_plays,
       count(DISTINCT visitor_id) AS unique_loads,
       ((2000 * unique_plays + unique_loads) // nullif(2 * unique_loads, 0)) / 1000 AS play_rate
FROM stored_events
GROUP BY event_date, media_id
