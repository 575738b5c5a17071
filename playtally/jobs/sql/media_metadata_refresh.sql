-- uses: media_refresh_decisions, usable_answers
WITH incoming AS (
    SELECT media_id, (doc ->> 'id')::BIGINT AS id, coalesce(name, '') AS name,
           regexp_replace(coalesce(doc ->> '$.assets[0].url', ''), '\.bin$', '.mp4') AS url,
           coalesce(channel, 'Unknown') AS channel, duration,
           coalesce(doc ->> 'created', '') AS created_at, coalesce(updated, '') AS updated_at
    FROM media_refresh_decisions
    JOIN usable_answers USING (media_id, fetch_id)
    JOIN tracked_media USING (media_id)
    WHERE decision <> 'keep'
)
SELECT * FROM incoming
UNION ALL
SELECT * FROM media_records ANTI JOIN incoming USING (media_id)
