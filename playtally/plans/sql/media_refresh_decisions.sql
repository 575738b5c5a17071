-- uses: usable_answers, typed_media
SELECT t.media_id,
       CASE WHEN a.media_id IS NULL THEN 'skip'
            WHEN m.media_id IS NULL THEN 'insert'
            WHEN a.updated_at IS NULL OR m.updated_at IS NULL THEN 'replace_uncompared'
            WHEN a.updated_at > m.updated_at THEN 'replace'
            ELSE 'keep' END AS decision,
       a.fetch_id,
       (SELECT count(*) FROM media_documents AS d WHERE d.media_id = t.media_id)
           - coalesce(a.turns, 0) AS failed_fetches
FROM tracked_media AS t
LEFT JOIN usable_answers AS a ON a.media_id = t.media_id AND a.turn = a.turns
LEFT JOIN typed_media AS m ON m.media_id = t.media_id
