-- uses: stored_events
SELECT * EXCLUDE (is_play)
FROM stored_events SEMI JOIN tracked_media USING (media_id)
WHERE event_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
