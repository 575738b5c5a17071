-- What the daily rule keeps of the events of whole daily runs.
-- uses: page_events
SELECT media_id, visitor_id, event_key, watched_percent, event_timestamp, ip_address, country,
       start_date AS event_date
FROM page_events
WHERE start_date IS NOT NULL AND NOT run_failed
QUALIFY row_number() OVER (
    PARTITION BY start_date, media_id, visitor_id, event_timestamp
    ORDER BY watched_percent DESC, event_key, ip_address, country
) = 1
