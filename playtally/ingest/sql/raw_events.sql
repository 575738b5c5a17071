-- The events of the usable raw lines, repeats included, under their UTC date.
-- uses: typed_lines
SELECT media_id, visitor_id, event_key, watched_percent, event_timestamp, ip_address, country,
       event_timestamp::DATE AS event_date
FROM typed_lines
WHERE media_id IS NOT NULL AND event_timestamp IS NOT NULL
