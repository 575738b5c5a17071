-- Every ordered pair of videos with a viewer in common, by brute force.
-- uses: stored_events
WITH played AS (
    SELECT media_id, visitor_id, count(*) OVER (PARTITION BY media_id) AS viewers
    FROM stored_events
    WHERE is_play AND visitor_id IS NOT NULL
    GROUP BY media_id, visitor_id
)
SELECT a.media_id, b.media_id AS related_media_id, least(a.viewers, b.viewers) AS fewer_viewers,
       count(*) AS shared_viewers, count(*) / (a.viewers + b.viewers - count(*)) AS similarity
FROM played AS a JOIN played AS b ON a.visitor_id = b.visitor_id AND a.media_id <> b.media_id
GROUP BY a.media_id, b.media_id, a.viewers, b.viewers
