-- The known documents without a hit, and why.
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
delivered AS (
    SELECT doc, count(*) AS lines, count(text) AS texts FROM corpus_lines GROUP BY doc
)
SELECT doc,
    CASE
        WHEN lines IS NULL THEN 'no_lines'
        WHEN texts = 0 THEN 'no_text'
        WHEN length IS NULL THEN 'no_tokens'
        ELSE 'no_hits'
    END AS reason,
    coalesce(lines, 0) AS lines,
    coalesce(length, 0) AS tokens
FROM (SELECT doc FROM corpus_lines UNION SELECT doc FROM doc_catalog)
ANTI JOIN counts USING (doc)
LEFT JOIN delivered USING (doc)
LEFT JOIN lengths USING (doc)
