-- uses: stored_events
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM stored_events JOIN media_records USING (media_id)
    WHERE event_timestamp IS NOT NULL
)
SELECT window_start, channel, count(*) AS event_rows, count(*) FILTER (is_play) AS play_rows,
       avg(least(watched_percent, 1)) FILTER (is_play) AS mean_progress
FROM windowed
GROUP BY window_start, channel
