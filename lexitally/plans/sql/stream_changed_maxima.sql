-- Each word's maximum and sum over the documents that the edits leave.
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
tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM winners
    WHERE action = 'put'
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT word, max(cnt) AS max_cnt, first(doc ORDER BY cnt DESC, doc) AS doc,
    sum(cnt)::BIGINT AS total, count(*) AS docs
FROM counts
GROUP BY word
