-- uses: calendar
WITH firsts AS (
    SELECT media_id, min(event_date) AS first_day
    FROM player_events JOIN tracked_media USING (media_id)
    GROUP BY media_id
), silent AS (
    SELECT media_id, event_date FROM firsts JOIN calendar ON event_date >= first_day
    EXCEPT
    SELECT media_id, event_date FROM player_events
), runs AS (
    SELECT *,
           event_date - (row_number() OVER (PARTITION BY media_id ORDER BY event_date))::INT AS run
    FROM silent
)
SELECT media_id, min(event_date) AS gap_start, max(event_date) AS gap_end,
       count(*)::INT AS missing_days, gap_end = (SELECT max(event_date) FROM calendar) AS ongoing
FROM runs
GROUP BY media_id, run
