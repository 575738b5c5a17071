-- uses: typed_lines
WITH visits AS (
    SELECT 'curated' AS zone, event_date AS day, visitor_id FROM player_events
    UNION ALL
    SELECT 'raw', folder_date, visitor_id FROM typed_lines
), judged AS (
    SELECT *, if(visitor_id IS NULL, day, max(day) OVER (PARTITION BY visitor_id))
              < DATE '2024-03-01' AS erased
    FROM visits
)
SELECT zone, day, count(*) AS rows_before, count(*) FILTER (NOT erased) AS rows_after,
       count(DISTINCT visitor_id) FILTER (erased) AS visitors_erased
FROM judged
GROUP BY zone, day
