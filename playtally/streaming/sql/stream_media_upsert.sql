-- Applies each video's answers one by one.
-- uses: usable_answers
WITH RECURSIVE store AS (
    SELECT media_id, turn, turns, fetch_id, updated_at FROM usable_answers WHERE turn = 1
    UNION ALL
    SELECT a.media_id, a.turn, a.turns,
           CASE WHEN a.updated_at <= s.updated_at THEN s.fetch_id ELSE a.fetch_id END,
           CASE WHEN a.updated_at <= s.updated_at THEN s.updated_at ELSE a.updated_at END
    FROM store AS s JOIN usable_answers AS a ON a.media_id = s.media_id AND a.turn = s.turn + 1
)
SELECT media_id, fetch_id, coalesce(name, '') AS name, coalesce(channel, 'Unknown') AS channel,
       duration, updated_at
FROM usable_answers JOIN tracked_media USING (media_id)
WHERE fetch_id IN (SELECT fetch_id FROM store WHERE turn = turns)
