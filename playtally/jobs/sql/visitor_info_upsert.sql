-- uses: raw_events, stored_events
WITH merged AS (
    SELECT * EXCLUDE (is_play), false AS is_new FROM stored_events
    UNION ALL
    SELECT *, true FROM raw_events
)
SELECT visitor_id, country, ip_address, event_timestamp AS last_seen,
       CASE WHEN bool_and(is_new) OVER visitor THEN 'inserted'
            WHEN is_new THEN 'updated'
            ELSE 'kept' END AS action
FROM merged
WHERE visitor_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW visitor AS (PARTITION BY visitor_id)
QUALIFY row_number() OVER (
    visitor ORDER BY event_timestamp DESC, is_new, event_key, country, ip_address
) = 1
