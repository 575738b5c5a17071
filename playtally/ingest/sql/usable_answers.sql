-- The video documents that were fetched successfully and are a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM media_documents
    WHERE http_status = 200
)
SELECT media_id, fetch_id, fetched_at, doc,
       row_number() OVER (PARTITION BY media_id ORDER BY fetched_at, fetch_id) AS turn,
       count(*) OVER (PARTITION BY media_id) AS turns,
       doc ->> 'name' AS name,
       (doc ->> 'duration')::DOUBLE AS duration,
       doc ->> 'updated' AS updated,
       CASE WHEN regexp_full_match(
           updated, '\d{4}(-\d\d){2}T([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
       ) THEN make_timestamp(epoch_us(
           try_cast(regexp_replace(updated, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
       )) END AS updated_at
FROM objects
WHERE doc IS NOT NULL
