-- uses: media_engagement_daily
SELECT d.media_id, d.event_date, d.unique_plays, coalesce(sum(e.unique_plays), 0) / 14 AS baseline
FROM media_engagement_daily AS d
LEFT JOIN media_engagement_daily AS e
    ON e.media_id = d.media_id AND e.event_date BETWEEN d.event_date - 14 AND d.event_date - 1
WHERE d.unique_plays >= 5 AND d.event_date >= (SELECT min(event_date) + 14 FROM player_events)
GROUP BY d.media_id, d.event_date, d.unique_plays
HAVING 14 * d.unique_plays > 3 * coalesce(sum(e.unique_plays), 0)
