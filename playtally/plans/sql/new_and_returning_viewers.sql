-- uses: stored_events
WITH seen AS (
    SELECT DISTINCT visitor_id, channel, event_date
    FROM stored_events JOIN media_records USING (media_id)
    WHERE is_play AND visitor_id IS NOT NULL
), judged AS (
    SELECT s.visitor_id, s.channel, s.event_date, count(e.event_date) AS anywhere,
           count(e.event_date) FILTER (e.channel IS NOT DISTINCT FROM s.channel) AS here
    FROM seen AS s
    LEFT JOIN seen AS e ON e.visitor_id = s.visitor_id AND e.event_date < s.event_date
    GROUP BY s.visitor_id, s.channel, s.event_date
)
SELECT event_date, channel, count(*) FILTER (anywhere = 0) AS new_viewers,
       count(*) FILTER (anywhere > 0 AND here = 0) AS crossover_viewers,
       count(*) FILTER (here > 0) AS returning_viewers
FROM judged
GROUP BY event_date, channel
