-- uses: stored_events, calendar
WITH active AS (
    SELECT DISTINCT visitor_id, event_date AS active_on FROM stored_events WHERE is_play
)
SELECT event_date,
       count(DISTINCT visitor_id) FILTER (active_on = event_date) AS viewers_1d,
       count(DISTINCT visitor_id) FILTER (active_on > event_date - 7) AS viewers_7d,
       count(DISTINCT visitor_id) AS viewers_28d,
       viewers_1d / nullif(viewers_28d, 0) AS stickiness
FROM calendar LEFT JOIN active ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date
