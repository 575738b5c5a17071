-- uses: visitor_engagement_daily
WITH days AS (
    SELECT *, sum(unique_plays) OVER (PARTITION BY visitor_id, media_id) AS video_plays
    FROM visitor_engagement_daily
    WHERE visitor_id IS NOT NULL
)
SELECT visitor_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date) AS active_days, sum(unique_loads)::BIGINT AS unique_loads,
       sum(unique_plays)::BIGINT AS unique_plays, round(sum(watch_time), 3) AS watch_time,
       first(media_id ORDER BY video_plays DESC, media_id)
           FILTER (video_plays > 0) AS favourite_media_id
FROM days
GROUP BY visitor_id
