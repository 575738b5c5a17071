-- uses: stored_events
WITH videos AS (
    SELECT media_id FROM tracked_media
    UNION SELECT media_id FROM media_records
    UNION SELECT media_id FROM stored_events
), described AS (
    SELECT media_id, media_id IN (SELECT media_id FROM tracked_media) AS tracked,
           media_id IN (SELECT media_id FROM media_records) AS has_record,
           count(event_date) AS event_rows, count(DISTINCT visitor_id) FILTER (is_play) AS viewers,
           max(event_date) AS last_event_date
    FROM videos LEFT JOIN stored_events USING (media_id)
    GROUP BY media_id
)
SELECT * FROM described WHERE NOT tracked OR NOT has_record OR event_rows = 0
