-- Each word's frequency per publication year, raw and pooled over five years.
WITH tokens AS (
    SELECT pub_year,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines JOIN doc_catalog USING (doc)
    WHERE pub_year IS NOT NULL
),
counts AS (
    SELECT pub_year, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
years AS (
    SELECT pub_year, count(*) AS length FROM tokens GROUP BY pub_year
),
cells AS (
    SELECT word, pub_year, length, coalesce(cnt, 0) AS cnt
    FROM (SELECT *, unnest((SELECT list(word) FROM vocabulary)) AS word FROM years)
    LEFT JOIN counts USING (pub_year, word)
)
SELECT word, pub_year, cnt, 1e6 * cnt / length AS per_million,
    1e6 * sum(cnt) OVER nearby / sum(length) OVER nearby AS smoothed
FROM cells
WINDOW nearby AS (PARTITION BY word ORDER BY pub_year RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
