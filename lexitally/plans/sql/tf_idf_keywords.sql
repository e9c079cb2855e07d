-- Each document's ten words of highest tf-idf.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS docs,
        cnt * ln((SELECT count(DISTINCT doc) FROM counts) / docs) AS weight
    FROM counts
)
SELECT doc,
    (row_number() OVER (PARTITION BY doc ORDER BY round(weight, 6) DESC, word))::INTEGER AS rank,
    word, cnt, docs, weight
FROM weighted
QUALIFY rank <= 10
