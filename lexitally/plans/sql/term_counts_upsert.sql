-- The counts after all edits, by recounting everything.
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
tokens AS (
    SELECT doc, change_id,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM edited
)
SELECT doc, word, count(*) AS cnt, change_id
FROM tokens JOIN vocabulary USING (word)
GROUP BY ALL
