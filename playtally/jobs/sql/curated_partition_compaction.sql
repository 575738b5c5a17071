-- uses: stored_events
SELECT event_date, count(*) AS rows_before,
       count(DISTINCT (media_id, visitor_id, event_key, event_timestamp)) AS rows_after,
       count(DISTINCT (media_id, visitor_id, event_key, event_timestamp))
           FILTER (is_play) AS plays_after
FROM stored_events
GROUP BY event_date
