-- Every day from the first to the last of the curated table.
SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
FROM player_events
