-- uses: stored_events
SELECT l.media_id, l.visitor_id, l.event_timestamp AS loaded_at, min(p.event_timestamp) AS played_at
FROM stored_events AS l
LEFT JOIN stored_events AS p
    ON p.is_play AND p.media_id = l.media_id AND p.visitor_id = l.visitor_id
    AND p.event_timestamp > l.event_timestamp
    AND p.event_timestamp <= l.event_timestamp + INTERVAL 60 MINUTE
WHERE NOT l.is_play AND l.visitor_id IS NOT NULL AND l.event_timestamp IS NOT NULL
GROUP BY ALL
