-- uses: stored_events, media_metadata_refresh
WITH durations AS (
    SELECT media_id, unnest(['before', 'after']) AS rule,
           unnest([earlier.duration, later.duration]) AS duration
    FROM media_metadata_refresh AS later LEFT JOIN media_records AS earlier USING (media_id)
    WHERE earlier.duration IS DISTINCT FROM later.duration
), reports AS (
    SELECT DISTINCT event_date, media_id, visitor_id, event_key, rule,
           round((watched_percent * duration)::VARCHAR::DECIMAL(38, 20), 3) AS seconds
    FROM stored_events JOIN durations USING (media_id)
    WHERE is_play AND visitor_id IS NOT NULL
)
SELECT event_date, media_id, visitor_id,
       coalesce(sum(seconds) FILTER (rule = 'before'), 0)::DOUBLE AS watch_time_before,
       coalesce(sum(seconds) FILTER (rule = 'after'), 0)::DOUBLE AS watch_time_after
FROM reports
GROUP BY event_date, media_id, visitor_id
