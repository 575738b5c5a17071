-- uses: typed_lines
SELECT folder_date, (folder_date - event_timestamp::DATE)::INT AS days_off, count(*) AS line_count,
       count(*) FILTER (time_text[:10] <> strftime(event_timestamp, '%Y-%m-%d')) AS offset_shifted,
       max(make_timestamp(epoch_us(landed_at))::DATE - event_timestamp::DATE)::INT
           AS max_landing_days
FROM typed_lines
WHERE media_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY folder_date, days_off
