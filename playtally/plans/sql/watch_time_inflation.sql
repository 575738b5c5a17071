-- uses: stored_events
WITH loads AS (
    SELECT channel, event_date, list(DISTINCT round(watched_percent * duration, 3)) AS seconds
    FROM stored_events JOIN media_records USING (media_id)
    WHERE is_play AND visitor_id IS NOT NULL AND duration IS NOT NULL
    GROUP BY channel, event_date, media_id, visitor_id, event_key
)
SELECT channel, strftime(event_date, '%Y-%m') AS year_month,
       round(sum(list_sum(seconds)), 3) AS watch_time,
       round(sum(list_max(seconds)), 3) AS furthest_watch_time,
       watch_time / nullif(furthest_watch_time, 0) - 1 AS inflation
FROM loads
GROUP BY channel, year_month
