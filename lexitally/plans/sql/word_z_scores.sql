-- Word rates in standard deviations from their mean.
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
)
SELECT doc, word, rate, CASE
    WHEN max(rate) OVER same_word > min(rate) OVER same_word
    THEN (rate - avg(rate) OVER same_word) / stddev_samp(rate) OVER same_word
END AS z
FROM rates
WINDOW same_word AS (PARTITION BY word)
