-- Each document's words by falling count.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT doc, list({'word': word, 'cnt': cnt} ORDER BY cnt DESC, word) AS terms
FROM counts
GROUP BY doc
