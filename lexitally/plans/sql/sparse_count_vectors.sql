-- Sparse vectors over the words of at least two documents.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
dictionary AS (
    SELECT word, row_number() OVER (ORDER BY sum(cnt) DESC, word) - 1 AS index
    FROM counts
    GROUP BY word
    HAVING count(*) >= 2
)
SELECT doc, (SELECT count(*) FROM dictionary) AS size,
    list(index ORDER BY index) AS indices, list(cnt ORDER BY index) AS counts
FROM counts JOIN dictionary USING (word)
GROUP BY doc
