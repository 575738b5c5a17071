-- uses: stored_events
WITH windows AS (
    SELECT visitor_id, min(event_timestamp) AS loaded_at,
           count(*) OVER (
               PARTITION BY visitor_id ORDER BY epoch_us(min(event_timestamp))
               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
           ) AS loads
    FROM stored_events
    WHERE visitor_id IS NOT NULL AND event_key IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY visitor_id, event_key
)
SELECT visitor_id, max(loads) AS peak_loads,
       first(loaded_at ORDER BY loads DESC, loaded_at) AS peak_start, count(*) AS total_loads
FROM windows
GROUP BY visitor_id
HAVING peak_loads >= 20
