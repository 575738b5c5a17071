-- uses: media_engagement_daily
WITH rates AS (
    SELECT channel, sum((play_rate * 1000)::BIGINT) AS thousandths, count(play_rate) AS n
    FROM media_records JOIN media_engagement_daily USING (media_id)
    GROUP BY channel
)
SELECT channel, ((thousandths + 5 * n) // nullif(10 * n, 0))::DOUBLE AS average_play_rate FROM rates
