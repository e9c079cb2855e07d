-- Each word's deviation of proportions; documents without it add their whole share.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
documents AS (
    SELECT doc, count(*) / sum(count(*)) OVER () AS expected FROM tokens GROUP BY doc
),
shares AS (
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY word) AS observed FROM counts
)
SELECT word, sum(cnt)::BIGINT AS cnt, count(*) AS docs,
    (sum(abs(observed - expected)) + 1 - sum(expected)) / 2 AS deviation
FROM shares JOIN documents USING (doc)
GROUP BY word
