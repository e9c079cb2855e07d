-- The author at the least Delta from each unknown document.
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
known AS (
    SELECT doc, author_id, word, rate
    FROM rates JOIN doc_catalog USING (doc)
    WHERE author_id IS NOT NULL AND NOT held_out
),
spreads AS (
    SELECT word, stddev_samp(rate) AS spread FROM known GROUP BY word HAVING max(rate) > min(rate)
),
profiles AS (
    SELECT author_id, word, avg(rate) AS profile FROM known GROUP BY ALL
)
SELECT doc, author_id, avg(abs(rate - profile) / spread) AS delta
FROM rates ANTI JOIN known USING (doc) JOIN spreads USING (word) JOIN profiles USING (word)
GROUP BY doc, author_id
QUALIFY row_number() OVER (PARTITION BY doc ORDER BY round(delta, 9), author_id) = 1
