-- uses: page_events
SELECT media_id, visitor_id, ip_address, country, event_key, watched_percent,
       time_text AS event_timestamp, try_cast(time_text[:10] AS DATE) AS event_date
FROM page_events AS e
WHERE start_date IS NULL AND NOT run_failed AND e.event_timestamp IS NOT NULL
