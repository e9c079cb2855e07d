-- Each word's documents in blocks of a thousand.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
postings AS (
    SELECT *, (row_number() OVER (PARTITION BY word ORDER BY doc) - 1) // 1000 AS block
    FROM counts
)
SELECT word, block::INTEGER AS block_no,
    list(doc ORDER BY doc) AS docs, list(cnt ORDER BY doc) AS counts
FROM postings
GROUP BY word, block
