-- uses: audience_overlaps
SELECT media_id, (row_number() OVER closest)::INT AS "position",
       related_media_id, shared_viewers, similarity
FROM audience_overlaps
WHERE shared_viewers >= 2
WINDOW closest AS (PARTITION BY media_id ORDER BY similarity DESC, related_media_id)
QUALIFY "position" <= 5
