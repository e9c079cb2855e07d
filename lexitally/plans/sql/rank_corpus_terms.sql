-- All words by falling maximum.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
maxima AS (
    SELECT word, max(cnt) AS cnt FROM counts GROUP BY word
)
SELECT coalesce(list({'word': word, 'cnt': cnt} ORDER BY cnt DESC, word), []) AS terms
FROM maxima
