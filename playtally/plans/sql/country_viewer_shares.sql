-- uses: stored_events, latest_events
WITH counted AS (
    SELECT country, count(*) AS country_viewers, sum(count(*)) OVER () AS everyone
    FROM latest_events
    WHERE visitor_id IN (
        SELECT visitor_id FROM stored_events WHERE is_play AND event_key IS NOT NULL
    )
    GROUP BY country
)
SELECT country, country_viewers,
       ((20000 * country_viewers + everyone) // (2 * everyone)) / 100 AS percent_viewers
FROM counted
