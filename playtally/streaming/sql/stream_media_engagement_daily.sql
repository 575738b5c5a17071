-- The stream ends with the same figures as the mart.
-- uses: media_engagement_daily
SELECT * FROM media_engagement_daily
