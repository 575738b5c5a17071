-- uses: stored_events
WITH marked AS (
    SELECT *, row(media_id, visitor_id, event_timestamp) AS short_key,
           count(DISTINCT is_play) OVER (
               PARTITION BY event_date, media_id, visitor_id, event_timestamp
           ) = 2 AS mixed
    FROM stored_events
)
SELECT event_date, count(*) AS total_rows,
       count(DISTINCT (short_key, event_key, watched_percent, ip_address, country))
           AS distinct_rows,
       count(DISTINCT (short_key, event_key)) AS four_key_rows,
       count(DISTINCT short_key) AS three_key_rows,
       count(DISTINCT short_key) FILTER (mixed) AS plays_at_risk
FROM marked
GROUP BY event_date
