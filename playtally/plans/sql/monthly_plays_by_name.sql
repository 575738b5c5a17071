-- uses: media_engagement_daily
SELECT m.name, strftime(d.event_date, '%Y-%m') AS year_month,
       sum(d.unique_plays)::BIGINT AS unique_plays
FROM media_records AS m JOIN media_engagement_daily AS d ON d.media_id = m.media_id
GROUP BY ALL
ORDER BY ALL
