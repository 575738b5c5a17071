-- uses: stored_events
WITH RECURSIVE played AS (
    SELECT DISTINCT visitor_id, media_id FROM stored_events WHERE is_play AND visitor_id IS NOT NULL
), held AS (
    SELECT visitor_id, media_id AS media_ids, media_id AS last_id, 1 AS set_size FROM played
    UNION ALL
    SELECT visitor_id, media_ids || ',' || media_id, media_id, set_size + 1
    FROM held JOIN played USING (visitor_id)
    WHERE media_id > last_id AND set_size < 4
    QUALIFY count(*) OVER (PARTITION BY media_ids, media_id) >= 20
)
SELECT media_ids, set_size, count(*) AS viewers FROM held WHERE set_size > 1 GROUP BY ALL
