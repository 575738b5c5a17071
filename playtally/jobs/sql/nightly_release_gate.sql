-- uses: checked_pages, page_events
WITH nights AS (
    SELECT event_date,
           CASE WHEN count(run_id) = 0 THEN 'failed'
                WHEN sum(len(elements)) = 0 THEN 'empty'
                ELSE 'published' END AS outcome
    FROM (SELECT DATE '2024-03-30' + unnest(range(10))::INT AS event_date)
    LEFT JOIN (FROM checked_pages WHERE NOT run_failed) ON start_date = event_date
    GROUP BY event_date
), live AS (
    SELECT *, max(event_date) FILTER (outcome = 'published') OVER (ORDER BY event_date) AS live_date
    FROM nights
), audiences AS (
    SELECT start_date, media_id, visitor_id, max(watched_percent) > 0.01 AS played
    FROM page_events SEMI JOIN media_records USING (media_id)
    WHERE NOT run_failed
    GROUP BY start_date, media_id, visitor_id
)
SELECT event_date, outcome, live_date,
       if(live_date IS NULL, NULL, count(DISTINCT media_id)) AS live_videos,
       if(live_date IS NULL, NULL, count(visitor_id)) AS live_loads,
       if(live_date IS NULL, NULL, count(visitor_id) FILTER (played)) AS live_plays
FROM live LEFT JOIN audiences ON start_date = live_date
GROUP BY event_date, outcome, live_date
