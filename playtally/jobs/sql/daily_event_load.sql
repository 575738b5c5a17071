-- uses: stored_events, daily_events
WITH loaded AS (SELECT * FROM daily_events WHERE event_date = DATE '2024-03-31')
SELECT * FROM loaded
UNION ALL
SELECT * EXCLUDE (is_play) FROM stored_events ANTI JOIN loaded USING (event_date)
