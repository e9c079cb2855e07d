-- The word-distribution lines that the edits change.
WITH valid_changes AS (
    SELECT DISTINCT *
    FROM doc_changes
    WHERE doc IS NOT NULL AND changed_at IS NOT NULL AND action IN ('put', 'delete')
),
winners AS (
    SELECT *
    FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY changed_at DESC, change_id DESC) = 1
),
edited AS (
    SELECT doc, text, NULL AS change_id FROM corpus_lines ANTI JOIN winners USING (doc)
    UNION ALL
    SELECT doc, text, change_id FROM winners WHERE action = 'put'
),
lines AS (
    SELECT 'old' AS side, doc, text FROM corpus_lines
    UNION ALL
    SELECT 'new', doc, text FROM edited
),
tokens AS (
    SELECT side, doc,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM lines
),
counts AS (
    SELECT side, doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
maxima AS (
    SELECT side, word, max(cnt) AS cnt FROM counts GROUP BY ALL
),
report AS (
    SELECT side, doc,
        doc || ' ' || string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word) AS line
    FROM counts
    GROUP BY side, doc
    UNION ALL
    SELECT side, NULL,
        concat_ws(' ', 'Total', string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word))
    FROM (VALUES ('old'), ('new')) AS sides (side) LEFT JOIN maxima USING (side)
    GROUP BY side
)
SELECT (doc IS NULL)::INTEGER AS section, doc,
    max(line) FILTER (side = 'old') AS old_line,
    max(line) FILTER (side = 'new') AS new_line
FROM report
GROUP BY doc
HAVING old_line IS DISTINCT FROM new_line
