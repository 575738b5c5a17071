-- uses: stored_events
WITH cells AS (
    SELECT *, strftime(event_date, '%Y-%m') AS year_month
    FROM stored_events JOIN media_records USING (media_id)
)
SELECT grouping(channel) = 1 AS all_channels, grouping(country) = 1 AS all_countries,
       grouping(year_month) = 1 AS all_months, channel, country, year_month,
       count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (is_play) AS viewers
FROM cells
GROUP BY CUBE (channel, country, year_month)
HAVING count(*) > 0
