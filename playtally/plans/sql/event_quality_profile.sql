-- uses: stored_events
SELECT event_date, count(*) AS total_rows,
       count(*) - count(visitor_id) AS null_visitors,
       count(*) - count(event_key) AS null_keys,
       count(*) - count(event_timestamp) AS null_times,
       count(*) - count(watched_percent) AS null_progress,
       count(*) FILTER (watched_percent < 0 OR watched_percent > 1) AS out_of_range,
       count(*) - count(*) FILTER (regexp_full_match(country, '[A-Z][A-Z]')) AS bad_countries,
       count(*) FILTER (event_timestamp::DATE <> event_date) AS wrong_day,
       count(*) FILTER (media_id NOT IN (SELECT media_id FROM media_records)) AS unknown_media
FROM stored_events
GROUP BY event_date
