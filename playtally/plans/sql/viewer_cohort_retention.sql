-- uses: weekly_plays
WITH cohorts AS (
    SELECT visitor_id, min(played_in) AS cohort_week FROM weekly_plays GROUP BY visitor_id
), chances AS (
    SELECT *, unnest(generate_series(
        0, ((SELECT max(played_in) FROM weekly_plays) - cohort_week) // 7
    ))::INT AS weeks_later
    FROM cohorts
)
SELECT cohort_week, weeks_later, count(DISTINCT c.visitor_id) AS cohort_size,
       count(DISTINCT p.visitor_id) AS active_viewers, active_viewers / cohort_size AS retention
FROM chances AS c
LEFT JOIN weekly_plays AS p
    ON p.visitor_id = c.visitor_id AND played_in = cohort_week + 7 * weeks_later
GROUP BY cohort_week, weeks_later
