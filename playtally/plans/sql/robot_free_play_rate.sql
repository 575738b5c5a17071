-- uses: stored_events, burst_visitor_detection
WITH loads AS (
    SELECT channel, bool_or(is_play)::INT AS played,
           visitor_id IN (SELECT visitor_id FROM burst_visitor_detection) AS robot
    FROM stored_events JOIN media_records USING (media_id)
    WHERE visitor_id IS NOT NULL
    GROUP BY channel, event_date, media_id, visitor_id
)
SELECT channel, count(*) AS unique_loads, count(*) FILTER (robot) AS robot_loads,
       avg(played) AS play_rate, avg(played) FILTER (NOT robot) AS human_play_rate
FROM loads
GROUP BY channel
