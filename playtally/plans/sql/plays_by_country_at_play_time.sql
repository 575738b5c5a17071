-- uses: stored_events, visitor_latest_info
WITH plays AS (
    SELECT visitor_id, min(event_timestamp) AS played_at
    FROM stored_events
    WHERE is_play AND visitor_id IS NOT NULL AND event_key IS NOT NULL
    GROUP BY event_date, media_id, visitor_id, event_key
), credited AS (
    SELECT latest.country AS latest_country, (
        SELECT seen.country
        FROM stored_events AS seen
        WHERE seen.visitor_id = plays.visitor_id AND seen.country IS NOT NULL
          AND seen.event_timestamp <= played_at
        ORDER BY seen.event_timestamp DESC, seen.event_key, seen.country
        LIMIT 1
    ) AS then_country
    FROM plays JOIN visitor_latest_info AS latest USING (visitor_id)
), credits AS (
    SELECT then_country AS country, true AS at_time,
           then_country IS DISTINCT FROM latest_country AS moved
    FROM credited
    UNION ALL
    SELECT latest_country, false, false FROM credited
)
SELECT country, count(*) FILTER (at_time) AS plays_at_time,
       count(*) FILTER (NOT at_time) AS plays_by_latest, count(*) FILTER (moved) AS plays_moved
FROM credits
GROUP BY country
