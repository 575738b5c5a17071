-- The curated events with their time in UTC, and whether each is a play.
SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp),
       coalesce(watched_percent > 0.01, false) AS is_play
FROM player_events
