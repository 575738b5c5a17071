WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(regexp_replace(
        lower(text),
        '([\x{3041}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}])', ' \1 ', 'g'
    ), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT row_number() OVER () AS item_row, text FROM (SELECT DISTINCT text FROM benchmark)
    )
), placed AS MATERIALIZED (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place,
           len(words) AS n_words
    FROM split
), alignments AS (
    SELECT doc.doc_id, item.item_row, doc.place - item.place AS shift,
           doc.n_words AS doc_words, item.n_words AS item_words, least(item.n_words, 13) AS width,
           list(item.place) AS equal_places
    FROM placed AS doc JOIN placed AS item USING (word)
    WHERE doc.doc_id IS NOT NULL AND item.item_row IS NOT NULL AND item.n_words >= 8
    GROUP BY ALL
    HAVING count(*) >= 7
), windows AS (
    SELECT *, unnest(range(greatest(0, -shift), least(item_words, doc_words - shift) - width + 1))
           AS first_place
    FROM alignments
), found AS (
    SELECT doc_id, max(first_place + width) - min(first_place) AS overlap_words
    FROM windows
    WHERE len(list_intersect(equal_places, range(first_place, first_place + width)))
          >= if(width = 13, 10, width - 1)
    GROUP BY doc_id, item_row, shift
)
SELECT doc_id, count(overlap_words) > 0 AS contaminated, count(overlap_words) AS n_overlaps,
       coalesce(max(overlap_words), 0) AS longest_overlap
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
