-- uses: raw_events, stored_events
WITH unseen AS (
    SELECT media_id, visitor_id, event_key, event_timestamp FROM raw_events
    EXCEPT
    SELECT media_id, visitor_id, event_key, event_timestamp FROM stored_events
), merged AS (
    SELECT event_date, false AS inserted FROM stored_events
    UNION ALL
    SELECT event_timestamp::DATE, true FROM unseen
)
SELECT event_date, count(*) FILTER (NOT inserted) AS rows_before,
       count(*) FILTER (inserted) AS rows_inserted, count(*) AS rows_after
FROM merged
GROUP BY event_date
