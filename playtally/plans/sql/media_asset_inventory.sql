-- uses: usable_answers
WITH assets AS (
    SELECT media_id, unnest(json_extract(doc, '$.assets[*]')) AS asset,
           generate_subscripts(json_extract(doc, '$.assets[*]'), 1)::INT AS "position"
    FROM usable_answers
    WHERE turn = turns
)
SELECT media_id, "position", asset ->> 'type' AS asset_type,
       regexp_replace(coalesce(asset ->> 'url', ''), '\.bin$', '.mp4') AS url,
       (asset ->> 'file_size')::BIGINT AS file_size
FROM assets
