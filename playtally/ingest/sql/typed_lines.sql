-- Every raw line, with the fields of those that are a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM raw_event_lines
)
SELECT line_id, folder_date, landed_at, line, doc,
       doc ->> 'media_id' AS media_id,
       doc ->> 'visitor_id' AS visitor_id,
       doc ->> 'event_key' AS event_key,
       (doc ->> 'watched_percent')::DOUBLE AS watched_percent,
       doc ->> 'ip_address' AS ip_address,
       doc ->> 'country' AS country,
       doc ->> 'event_timestamp' AS time_text,
       CASE WHEN regexp_full_match(
           time_text, '\d{4}(-\d\d){2}T([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
       ) THEN make_timestamp(epoch_us(
           try_cast(regexp_replace(time_text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
       )) END AS event_timestamp
FROM objects
