-- uses: raw_events, stored_events
WITH merged AS (
    SELECT * EXCLUDE (is_play), false AS is_new FROM stored_events
    UNION ALL
    SELECT *, true FROM raw_events
)
SELECT event_date, media_id,
       CASE WHEN max(watched_percent) > 0.01
            THEN count(DISTINCT visitor_id) FILTER (watched_percent > 0.01) END AS unique_plays,
       count(DISTINCT visitor_id) AS unique_loads,
       ((2000 * unique_plays + unique_loads) // nullif(2 * unique_loads, 0)) / 1000 AS play_rate,
       bool_or(is_new) AS refreshed
FROM merged
GROUP BY event_date, media_id
