-- uses: monthly_plays_by_name, channel_average_play_rate, top_countries_by_viewers
SELECT 'monthly_plays' AS report, name AS label, year_month, unique_plays::DOUBLE AS value
FROM monthly_plays_by_name
UNION ALL
SELECT 'channel_rate', channel, NULL, average_play_rate FROM channel_average_play_rate
UNION ALL
SELECT 'top_countries', country, NULL, percent_viewers FROM top_countries_by_viewers
