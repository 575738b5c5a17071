-- uses: session_events
SELECT visitor_id, session_no,
       min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       first(media_id ORDER BY event_timestamp, media_id) AS entry_media_id,
       first(media_id ORDER BY event_timestamp DESC, media_id) AS exit_media_id,
       count(DISTINCT event_key) AS loads,
       count(DISTINCT media_id) FILTER (is_play) AS videos_played
FROM session_events
GROUP BY visitor_id, session_no
