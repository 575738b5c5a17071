-- uses: stored_events
WITH valued AS (
    SELECT *, is_play AND visitor_id IS NOT NULL AS credited,
           {'load': event_key, 'seconds': round(watched_percent * duration, 3)} AS report
    FROM stored_events LEFT JOIN media_records USING (media_id)
)
SELECT event_date, media_id, visitor_id,
       count(DISTINCT event_key) FILTER (credited) AS unique_plays,
       count(DISTINCT event_key) AS unique_loads,
       ((2000 * unique_plays + unique_loads) // greatest(2 * unique_loads, 1)) / 1000 AS play_rate,
       coalesce(round(list_sum(
           [kept.seconds FOR kept IN list(DISTINCT report) FILTER (credited)]
       ), 3), 0) AS watch_time
FROM valued
GROUP BY event_date, media_id, visitor_id
