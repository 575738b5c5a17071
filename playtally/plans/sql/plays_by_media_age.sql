-- uses: stored_events, typed_media
SELECT channel, ((event_date - created_at::DATE) // 7)::INT AS age_week,
       count(DISTINCT media_id) AS videos,
       count(DISTINCT (event_date, media_id, visitor_id)) AS unique_loads,
       count(DISTINCT (event_date, media_id, visitor_id)) FILTER (is_play) AS unique_plays
FROM stored_events JOIN typed_media USING (media_id)
WHERE visitor_id IS NOT NULL AND event_date >= created_at::DATE
GROUP BY channel, age_week
