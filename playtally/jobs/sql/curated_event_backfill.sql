-- uses: raw_events
SELECT DISTINCT ON (media_id, visitor_id, event_key, event_timestamp) *
FROM raw_events
ORDER BY watched_percent DESC, ip_address, country
