-- Who played which video in which week.
-- uses: stored_events
SELECT DISTINCT media_id, visitor_id, date_trunc('week', event_date)::DATE AS played_in
FROM stored_events
WHERE is_play AND visitor_id IS NOT NULL
