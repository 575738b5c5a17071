-- uses: checked_pages
WITH sized AS (
    SELECT *, len(elements) AS n, max(page_no) OVER (PARTITION BY run_id, media_id) AS last_page
    FROM checked_pages
)
SELECT run_id, media_id, count(*) AS page_count, count(*) FILTER (NOT good) AS bad_pages,
       greatest(max(page_no), 0) - count(*) FILTER (page_no > 0) AS missing_pages,
       coalesce(sum(n), 0)::BIGINT AS event_count,
       bool_and(good AND (n < 100) = (page_no = last_page)) AND missing_pages = 0 AS complete
FROM sized
GROUP BY run_id, media_id
