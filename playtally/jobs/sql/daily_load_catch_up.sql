-- uses: checked_pages, daily_events
WITH days AS (
    SELECT start_date, bool_and(run_failed) AS all_failed,
           count(DISTINCT run_id) FILTER (run_failed) AS failed_runs,
           coalesce(sum(len(elements)) FILTER (NOT run_failed), 0)::BIGINT AS raw_rows
    FROM checked_pages
    WHERE start_date IS NOT NULL
    GROUP BY start_date
)
SELECT start_date AS event_date,
       CASE WHEN all_failed THEN 'failed'
            WHEN raw_rows = 0 THEN 'empty'
            ELSE 'loaded' END AS outcome,
       failed_runs, raw_rows,
       (SELECT count(*) FROM daily_events AS e WHERE e.event_date = start_date) AS curated_rows
FROM days
