-- The counts that each edit changed.
WITH valid_changes AS (
    SELECT DISTINCT *
    FROM doc_changes
    WHERE doc IS NOT NULL AND changed_at IS NOT NULL AND action IN ('put', 'delete')
),
edits AS (
    SELECT *, row_number() OVER (PARTITION BY doc ORDER BY changed_at, change_id) AS version
    FROM valid_changes
),
lines AS (
    SELECT doc, 0 AS version, text FROM corpus_lines
    UNION ALL
    SELECT doc, version, text FROM edits WHERE action = 'put'
),
tokens AS (
    SELECT doc, version,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM lines
),
counts AS (
    SELECT doc, version, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
compared AS (
    SELECT doc, version, word, coalesce(old.cnt, 0) AS old_cnt, coalesce(new.cnt, 0) AS new_cnt
    FROM (SELECT doc, version + 1 AS version, word, cnt FROM counts) AS old
    FULL JOIN counts AS new USING (doc, version, word)
)
SELECT change_id, doc, word, old_cnt, new_cnt
FROM compared JOIN edits USING (doc, version)
WHERE old_cnt <> new_cnt
