WITH RECURSIVE homes AS (
    SELECT visitor_id, ip_address
    FROM player_events
    WHERE visitor_id IS NOT NULL AND ip_address IS NOT NULL
    GROUP BY visitor_id, ip_address
    QUALIFY count(*) OVER (PARTITION BY ip_address) <= 20
), reachable AS (
    SELECT visitor_id, visitor_id AS relative FROM player_events WHERE visitor_id IS NOT NULL
    UNION
    SELECT r.visitor_id, b.visitor_id
    FROM reachable AS r
    JOIN homes AS a ON a.visitor_id = r.relative
    JOIN homes AS b ON b.ip_address = a.ip_address
)
SELECT visitor_id, min(relative) AS household_id, count(*) AS household_size
FROM reachable
GROUP BY visitor_id
