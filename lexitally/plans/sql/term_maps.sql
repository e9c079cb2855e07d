-- Each document's counts as a map.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT doc, map(list(word ORDER BY word), list(cnt ORDER BY word)) AS terms,
    count(*)::INTEGER AS n_terms, sum(cnt)::BIGINT AS hits
FROM counts
GROUP BY doc
