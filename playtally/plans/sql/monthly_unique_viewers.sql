-- uses: stored_events
SELECT media_id, strftime(event_date, '%Y-%m') AS year_month,
       count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (is_play) AS viewers,
       count(DISTINCT (event_date, visitor_id))
           FILTER (is_play AND visitor_id IS NOT NULL) AS summed_daily_plays,
       summed_daily_plays / nullif(viewers, 0) AS days_per_viewer
FROM stored_events
GROUP BY media_id, year_month
