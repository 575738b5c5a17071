-- uses: stored_events
WITH steps AS (
    SELECT visitor_id, media_id AS from_media_id, lead(media_id) OVER in_order AS to_media_id,
           lead(event_timestamp) OVER in_order <= event_timestamp + INTERVAL 30 MINUTE AS soon
    FROM stored_events
    WHERE is_play AND visitor_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY event_timestamp, media_id)
)
SELECT from_media_id, to_media_id, count(*) AS transitions, count(DISTINCT visitor_id) AS viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_media_id) AS share
FROM steps
WHERE soon AND from_media_id <> to_media_id
GROUP BY from_media_id, to_media_id
