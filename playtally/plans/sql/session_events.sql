-- The events with a visitor and a time, each with the number of its visit.
-- uses: stored_events
WITH paused AS (
    SELECT *, coalesce(event_timestamp > lag(event_timestamp) OVER (
        PARTITION BY visitor_id ORDER BY event_timestamp
    ) + INTERVAL 30 MINUTE, true) AS opens
    FROM stored_events
    WHERE visitor_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT *,
       (sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY event_timestamp))::INT AS session_no
FROM paused
