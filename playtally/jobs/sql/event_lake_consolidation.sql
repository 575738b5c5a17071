-- uses: stored_events, page_events, raw_events
WITH copies AS (
    SELECT *, 'stored' AS source FROM stored_events
    UNION ALL BY NAME
    SELECT *, 'pages' AS source FROM page_events
    UNION ALL BY NAME
    SELECT *, 'raw' AS source FROM raw_events
)
SELECT media_id, visitor_id, event_key, watched_percent, event_timestamp, ip_address, country,
       event_timestamp::DATE AS event_date,
       bool_or(source = 'stored') OVER same_event AS in_stored,
       bool_or(source = 'pages') OVER same_event AS in_pages,
       bool_or(source = 'raw') OVER same_event AS in_raw
FROM copies
WHERE event_timestamp IS NOT NULL
WINDOW same_event AS (PARTITION BY media_id, visitor_id, event_key, event_timestamp)
QUALIFY row_number() OVER (
    same_event ORDER BY watched_percent DESC, ip_address DESC, country DESC
) = 1
