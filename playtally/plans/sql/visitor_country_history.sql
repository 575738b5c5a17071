-- uses: stored_events
WITH sighted AS (
    SELECT visitor_id, event_timestamp, first(country ORDER BY event_key, country) AS country
    FROM stored_events
    WHERE visitor_id IS NOT NULL AND event_timestamp IS NOT NULL AND country IS NOT NULL
    GROUP BY visitor_id, event_timestamp
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY event_timestamp)
            - row_number() OVER (PARTITION BY visitor_id, country ORDER BY event_timestamp) AS run
    FROM sighted
)
SELECT visitor_id, min(event_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY visitor_id ORDER BY valid_from) AS valid_to,
       country, count(*) AS sightings
FROM runs
GROUP BY visitor_id, country, run
