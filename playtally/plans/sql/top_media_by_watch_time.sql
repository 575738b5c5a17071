-- uses: stored_events
WITH reports AS (
    SELECT DISTINCT channel, event_date, media_id, visitor_id, event_key,
           round(watched_percent * duration, 3) AS seconds
    FROM stored_events JOIN media_records USING (media_id)
    WHERE is_play AND visitor_id IS NOT NULL AND duration IS NOT NULL
), videos AS (
    SELECT channel, strftime(event_date, '%Y-%m') AS year_month, media_id,
           round(sum(seconds), 3) AS watch_time
    FROM reports
    GROUP BY ALL
)
SELECT channel, year_month,
       (row_number() OVER (chart ORDER BY watch_time DESC, media_id))::INT AS "position",
       media_id, watch_time, watch_time / nullif(sum(watch_time) OVER chart, 0) AS channel_share
FROM videos
WINDOW chart AS (PARTITION BY channel, year_month)
QUALIFY "position" <= 10
