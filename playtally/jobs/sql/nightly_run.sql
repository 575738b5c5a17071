-- uses: daily_events, media_metadata_refresh
SELECT media_id, channel, duration, count(*) AS curated_rows,
       count(DISTINCT visitor_id) AS unique_loads,
       CASE WHEN max(watched_percent) > 0.01
            THEN count(DISTINCT visitor_id) FILTER (watched_percent > 0.01) END AS unique_plays
FROM daily_events JOIN media_metadata_refresh USING (media_id)
WHERE event_date = DATE '2024-04-01'
GROUP BY media_id, channel, duration
