-- uses: typed_lines
WITH objects AS (
    SELECT folder_date, doc, count(*) OVER (PARTITION BY folder_date) AS folder_lines
    FROM typed_lines
    WHERE doc IS NOT NULL
), fields AS (
    SELECT folder_date, folder_lines,
           unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM objects
)
SELECT folder_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS line_count, count(*) / min(folder_lines) AS line_share,
       field_name IN ('media_id', 'visitor_id', 'ip_address', 'country', 'event_key',
                      'watched_percent', 'event_timestamp', 'event_date') AS declared
FROM fields
GROUP BY ALL
