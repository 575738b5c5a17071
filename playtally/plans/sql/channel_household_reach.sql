-- uses: stored_events, visitor_household_clusters
SELECT channel, count(DISTINCT visitor_id) AS viewers, count(DISTINCT household_id) AS households
FROM stored_events
JOIN media_records USING (media_id)
JOIN visitor_household_clusters USING (visitor_id)
WHERE is_play
GROUP BY channel
