-- uses: stored_events, usable_answers
WITH versions AS (
    SELECT media_id, first(duration ORDER BY turn) AS duration,
           CASE WHEN updated_at = min(updated_at) OVER (PARTITION BY media_id)
                THEN '-infinity'::TIMESTAMP ELSE updated_at END AS valid_from
    FROM usable_answers
    WHERE duration IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY media_id, updated_at
), reports AS (
    SELECT DISTINCT event_date, e.media_id, visitor_id, event_key,
           round(watched_percent * duration, 3) AS seconds
    FROM stored_events AS e
    ASOF JOIN versions AS v ON v.media_id = e.media_id AND event_timestamp >= valid_from
    WHERE is_play AND visitor_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT media_id, strftime(event_date, '%Y-%m') AS year_month,
       count(*) AS counted_plays, round(sum(seconds), 3) AS watch_time
FROM reports
GROUP BY ALL
