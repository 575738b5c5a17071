WITH days AS (SELECT event_date, count(*) AS n FROM player_events GROUP BY event_date)
SELECT event_date,
       CASE WHEN n IS NULL THEN 'dropped'
            WHEN folder IS NULL THEN 'added'
            WHEN folder <> 'curated/events/event_date=' || event_date || '/' THEN 'relocated'
            ELSE 'kept' END AS action,
       coalesce(n, 0) AS visible_rows
FROM days FULL JOIN catalog_partitions USING (event_date)
