-- uses: raw_events, stored_events
WITH raw_keys AS (
    SELECT [media_id, visitor_id, event_key] AS ids, event_timestamp,
           max(watched_percent) AS progress
    FROM raw_events
    GROUP BY ALL
), curated_keys AS (
    SELECT [media_id, visitor_id, event_key] AS ids, event_timestamp,
           max(watched_percent) AS progress
    FROM stored_events
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(r.event_timestamp, c.event_timestamp)::DATE AS utc_date,
       count(*) FILTER (r.event_timestamp = c.event_timestamp) AS in_both,
       count(*) FILTER (c.ids IS NULL) AS raw_only,
       count(*) FILTER (r.ids IS NULL) AS curated_only,
       count(*) FILTER (
           r.event_timestamp = c.event_timestamp AND r.progress IS DISTINCT FROM c.progress
       ) AS progress_differs
FROM raw_keys AS r
FULL JOIN curated_keys AS c
    ON r.ids IS NOT DISTINCT FROM c.ids AND r.event_timestamp = c.event_timestamp
GROUP BY utc_date
