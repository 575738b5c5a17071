SELECT 'events' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM player_events
UNION ALL
SELECT 'media_info', 'table', count(*) FROM media_records
UNION ALL
SELECT 'fact_media_engagement_daily', 'view', count(DISTINCT (event_date, media_id))
FROM player_events
UNION ALL
SELECT 'fact_visitor_engagement_daily', 'view', count(DISTINCT (event_date, media_id, visitor_id))
FROM player_events
UNION ALL
SELECT 'visitor_info', 'view', count(DISTINCT [visitor_id]) FROM player_events
