-- One word-distribution report per folder.
WITH tokens AS (
    SELECT folder, doc,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT folder, doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
maxima AS (
    SELECT folder, word, max(cnt) AS cnt FROM counts GROUP BY ALL
),
report AS (
    SELECT folder, doc,
        doc || ' ' || string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word) AS line
    FROM counts
    GROUP BY folder, doc
    UNION ALL
    SELECT folder, NULL,
        concat_ws(' ', 'Total', string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word))
    FROM (SELECT DISTINCT folder FROM corpus_lines) LEFT JOIN maxima USING (folder)
    GROUP BY folder
)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY doc NULLS LAST) AS line_no,
    line
FROM report
