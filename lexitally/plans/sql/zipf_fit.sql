-- Per language, the line of log count on log rank.
WITH tokens AS (
    SELECT lang, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM documents
),
counts AS (
    SELECT lang, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
points AS (
    SELECT lang, cnt, ln(cnt) AS y,
        ln(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC)) AS x
    FROM counts
)
SELECT lang, sum(cnt)::BIGINT AS tokens, count(*) AS distinct_words,
    if(max(cnt) > min(cnt), regr_slope(y, x), 0) AS slope,
    regr_intercept(y, x) AS intercept,
    if(max(cnt) > min(cnt), corr(y, x) ^ 2, NULL) AS r_squared
FROM points
GROUP BY lang
HAVING count(*) >= 2
