-- uses: stored_events
WITH reported AS (
    SELECT event_date, media_id, visitor_id, event_key,
           list_reverse_sort(list(DISTINCT watched_percent)) AS progress
    FROM stored_events
    WHERE is_play AND visitor_id IS NOT NULL AND event_key IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (progress), len(progress) AS progress_values, progress[1] AS highest_progress,
       list_sum(progress[2:]) AS surplus_progress
FROM reported
WHERE len(progress) > 1
