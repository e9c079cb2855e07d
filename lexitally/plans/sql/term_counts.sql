-- Counts per document and vocabulary word, ranked within the document.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY doc ORDER BY cnt DESC, word))::INTEGER AS rank
FROM counts
