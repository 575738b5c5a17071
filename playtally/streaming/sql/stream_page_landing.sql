-- uses: page_events
SELECT run_id, media_id, page_no, "position", visitor_id, ip_address, country, event_key,
       watched_percent, time_text AS event_timestamp
FROM page_events
