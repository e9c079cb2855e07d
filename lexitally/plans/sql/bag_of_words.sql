-- The numbered lines of the count-vector report.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY doc) AS line_no, doc,
    doc || ' ' || string_agg(cnt::VARCHAR, ', ' ORDER BY word) AS line
FROM counts
GROUP BY doc
