-- Each document's distribution line.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT 0 AS section, doc,
    doc || ' ' || string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word) AS line
FROM counts
GROUP BY doc
