-- The events on all good pages.
-- uses: checked_pages
WITH unpacked AS (
    SELECT run_id, media_id, start_date, page_no, run_failed,
           unnest(elements) AS doc, generate_subscripts(elements, 1)::INT AS "position"
    FROM checked_pages
)
SELECT * EXCLUDE (doc),
       doc ->> 'visitor_key' AS visitor_id,
       doc ->> 'ip' AS ip_address,
       doc ->> 'country' AS country,
       doc ->> 'event_key' AS event_key,
       (doc ->> 'percent_viewed')::DOUBLE AS watched_percent,
       doc ->> 'received_at' AS time_text,
       CASE WHEN regexp_full_match(
           time_text, '\d{4}(-\d\d){2}T([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
       ) THEN make_timestamp(epoch_us(
           try_cast(regexp_replace(time_text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
       )) END AS event_timestamp
FROM unpacked
