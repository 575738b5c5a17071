-- uses: typed_lines
SELECT DISTINCT ON (media_id, visitor_id, event_timestamp)
       media_id, visitor_id, event_key, watched_percent, event_timestamp, ip_address, country,
       folder_date AS event_date
FROM typed_lines
WHERE folder_date = DATE '2024-02-20' AND media_id IS NOT NULL
ORDER BY watched_percent DESC, event_key, ip_address, country
