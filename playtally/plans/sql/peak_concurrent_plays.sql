-- uses: stored_events
WITH views AS (
    SELECT media_id, epoch_us(min(event_timestamp)) AS began,
           (round(least(max(watched_percent), 1) * duration, 3) * 1000)::BIGINT * 1000 AS micros
    FROM stored_events JOIN media_records USING (media_id)
    WHERE is_play AND event_key IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY media_id, visitor_id, event_key, duration
    HAVING micros > 0
), edges AS (
    SELECT media_id, unnest([began, began + micros]) AS moment, unnest([1, -1]) AS step FROM views
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY media_id ORDER BY moment) AS running FROM edges
)
SELECT media_id, count(*) // 2 AS view_count, max(running)::BIGINT AS peak,
       make_timestamp(first(moment ORDER BY running DESC, moment)) AS peak_at
FROM levels
GROUP BY media_id
