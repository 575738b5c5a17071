-- uses: session_events
SELECT visitor_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS event_rows, bool_or(is_play) AS played
FROM session_events
GROUP BY visitor_id, session_no
