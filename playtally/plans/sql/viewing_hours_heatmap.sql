-- uses: stored_events
WITH views AS (
    SELECT media_id, min(event_timestamp) AS began, bool_or(is_play) AS played
    FROM stored_events
    WHERE event_key IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY media_id, visitor_id, event_key
)
SELECT channel, isodow(began)::INT AS weekday, hour(began)::INT AS utc_hour,
       count(*) AS loads, count(*) FILTER (played) AS plays,
       ((2000 * plays + loads) // (2 * loads)) / 1000 AS play_rate
FROM views JOIN media_records USING (media_id)
GROUP BY channel, weekday, utc_hour
