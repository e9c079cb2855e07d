-- Co-occurrence and correlation of every two vocabulary words.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
lengths AS (
    SELECT doc, count(*) AS length FROM tokens GROUP BY doc
),
rates AS (
    SELECT doc, word, coalesce(cnt, 0) / length AS rate
    FROM (SELECT *, unnest((SELECT list(word) FROM vocabulary)) AS word FROM lengths)
    LEFT JOIN counts USING (doc, word)
    WHERE length >= 100
),
measured AS (
    SELECT a.word AS word_a, b.word AS word_b,
        count(*) FILTER (a.rate > 0 AND b.rate > 0) AS both_docs,
        CASE
            WHEN max(a.rate) > min(a.rate) AND max(b.rate) > min(b.rate) THEN corr(a.rate, b.rate)
        END AS correlation
    FROM rates AS a JOIN rates AS b ON a.doc = b.doc AND a.word < b.word
    GROUP BY ALL
)
SELECT a.word AS word_a, b.word AS word_b, coalesce(both_docs, 0) AS both_docs, correlation
FROM vocabulary AS a
JOIN vocabulary AS b ON a.word < b.word
LEFT JOIN measured ON word_a = a.word AND word_b = b.word
