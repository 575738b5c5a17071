-- uses: checked_pages
WITH sized AS (
    SELECT *, max(page_no) OVER (PARTITION BY start_date, run_id, media_id) AS last_page
    FROM checked_pages
    WHERE start_date IS NOT NULL
), listings AS (
    SELECT start_date, media_id, run_failed,
           bool_and(good AND (len(elements) < 100) = (page_no = last_page))
               AND count(*) FILTER (page_no > 0) = greatest(max(page_no), 0) AS complete
    FROM sized
    GROUP BY start_date, media_id, run_id, run_failed
), wanted AS (
    SELECT DATE '2024-03-30' + unnest(range(10))::INT AS start_date, media_id
    FROM tracked_media
)
SELECT start_date, media_id,
       CASE WHEN count(complete) = 0 THEN 'not_requested'
            WHEN bool_or(complete) THEN 'run_failed'
            ELSE 'incomplete' END AS reason,
       count(complete) AS attempts
FROM wanted LEFT JOIN listings USING (start_date, media_id)
GROUP BY start_date, media_id
HAVING count(*) FILTER (complete AND NOT run_failed) = 0
