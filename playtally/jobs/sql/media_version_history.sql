-- uses: usable_answers
SELECT media_id, (row_number() OVER in_order)::INT AS version_no,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to,
       first(name ORDER BY turn) AS name, first(duration ORDER BY turn) AS duration,
       count(*) AS times_seen
FROM usable_answers
WHERE updated_at IS NOT NULL
GROUP BY media_id, updated_at
WINDOW in_order AS (PARTITION BY media_id ORDER BY updated_at)
