-- uses: page_events
SELECT event_timestamp::DATE AS event_date, media_id,
       count(DISTINCT (visitor_id, event_key, event_timestamp)) AS curated_rows,
       count(DISTINCT visitor_id) AS unique_loads,
       CASE WHEN max(watched_percent) > 0.01
            THEN count(DISTINCT visitor_id) FILTER (watched_percent > 0.01) END AS unique_plays
FROM page_events
WHERE start_date IS NULL AND NOT run_failed AND event_timestamp IS NOT NULL
GROUP BY event_date, media_id
