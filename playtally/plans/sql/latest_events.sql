-- Each visitor's latest event.
-- uses: stored_events
SELECT DISTINCT ON (visitor_id) *
FROM stored_events
ORDER BY visitor_id, event_timestamp DESC, event_key, country, ip_address
