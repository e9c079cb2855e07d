-- The count-vector report over the collection's 100 commonest words.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
commonest AS (
    SELECT word FROM tokens GROUP BY word ORDER BY count(*) DESC, word LIMIT 100
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN commonest USING (word)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY doc) AS line_no, doc,
    doc || ' ' || string_agg(cnt::VARCHAR, ', ' ORDER BY word) AS line
FROM counts
GROUP BY doc
