-- uses: typed_lines
SELECT line_id, folder_date,
       CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN media_id IS NULL THEN 'no_media_id'
            WHEN time_text IS NULL THEN 'no_timestamp'
            ELSE 'bad_timestamp' END AS reason,
       line
FROM typed_lines
WHERE media_id IS NULL OR event_timestamp IS NULL
