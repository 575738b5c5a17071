-- uses: stored_events
WITH views AS (
    SELECT media_id, max(watched_percent) AS progress, unnest(range(10, 101, 10))::INT AS mark
    FROM stored_events
    WHERE event_key IS NOT NULL
    GROUP BY media_id, visitor_id, event_key
    HAVING bool_or(is_play)
)
SELECT media_id, mark, count(*) AS started, count(*) FILTER (progress >= mark / 100) AS reached,
       reached / started AS retention
FROM views
GROUP BY media_id, mark
