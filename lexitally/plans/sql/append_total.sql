-- The distribution lines and the closing line, told apart by section.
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
),
report AS (
    SELECT 0 AS section, doc,
        doc || ' ' || string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word) AS line
    FROM counts
    GROUP BY doc
    UNION ALL
    SELECT 1 AS section, NULL::VARCHAR AS doc,
        concat_ws(' ', 'Total', string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word)) AS line
    FROM maxima
)
SELECT section, doc, line
FROM report
