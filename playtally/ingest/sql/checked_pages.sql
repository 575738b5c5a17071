-- Every page, with its elements if it is good and whether its run failed.
WITH judged AS (
    SELECT *, coalesce(
        http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\['), false
    ) AS good
    FROM event_pages
)
SELECT *, json_extract(CASE WHEN good THEN body END, '$[*]') AS elements,
       bool_or(NOT good) OVER (PARTITION BY start_date, run_id) AS run_failed
FROM judged
