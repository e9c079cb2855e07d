-- The Jensen-Shannon divergence of each document's hits from everyone's.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
cells AS (
    SELECT doc, word, coalesce(cnt, 0) AS cnt
    FROM (
        SELECT doc, unnest((SELECT list(word) FROM vocabulary)) AS word
        FROM (SELECT DISTINCT doc FROM corpus_lines)
    )
    LEFT JOIN counts USING (doc, word)
),
shares AS (
    SELECT doc, (sum(cnt) OVER (PARTITION BY doc))::BIGINT AS hits, cnt / nullif(hits, 0) AS p,
        sum(cnt) OVER (PARTITION BY word) / sum(cnt) OVER () AS q
    FROM cells
    QUALIFY hits > 0
)
SELECT doc, hits, sum(
    if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)
) / 2 AS divergence
FROM shares
GROUP BY doc, hits
