-- uses: weekly_plays
WITH weeks AS (
    SELECT media_id, unnest(generate_series(
        min(played_in), (SELECT max(played_in) FROM weekly_plays), INTERVAL 7 DAY
    ))::DATE AS week_start
    FROM weekly_plays
    GROUP BY media_id
)
SELECT media_id, week_start, count(*) FILTER (played_in = week_start) AS viewers,
       (viewers - count(*) FILTER (played_in = week_start - 7))
           / nullif(count(*) FILTER (played_in = week_start - 7), 0) AS growth,
       count(DISTINCT visitor_id) FILTER (played_in <= week_start) AS reach
FROM weeks JOIN weekly_plays USING (media_id)
GROUP BY media_id, week_start
