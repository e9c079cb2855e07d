-- Each document's length, variety, coverage and entropy.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
lengths AS (
    SELECT doc, count(*) AS length FROM tokens GROUP BY doc
),
profiles AS (
    SELECT doc, length, coalesce(sum(cnt) FILTER (word_no IS NOT NULL), 0)::BIGINT AS hits,
        count(*) AS distinct_words, count(*) FILTER (cnt = 1) AS once_words,
        sum(cnt / length * log2(length / cnt)) AS entropy
    FROM counts JOIN lengths USING (doc) LEFT JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT doc, lines, coalesce(length, 0) AS tokens, coalesce(hits, 0) AS hits,
    coalesce(distinct_words, 0) AS distinct_words, coalesce(once_words, 0) AS once_words,
    hits / length AS coverage, entropy
FROM (SELECT doc, count(*) AS lines FROM corpus_lines GROUP BY doc) LEFT JOIN profiles USING (doc)
