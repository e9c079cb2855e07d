-- The documents that consist of several files.
WITH tokens AS (
    SELECT doc, file_id,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, file_id, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
files AS (
    SELECT doc, file_id, coalesce(sum(cnt), 0)::BIGINT AS hits
    FROM (SELECT DISTINCT doc, file_id FROM corpus_lines) LEFT JOIN counts USING (doc, file_id)
    GROUP BY ALL
),
spread AS (
    SELECT doc, count(DISTINCT folder) AS folders FROM corpus_lines GROUP BY doc
)
SELECT doc, count(*) AS files, folders, sum(hits)::BIGINT AS hits,
    first(file_id ORDER BY hits DESC, file_id) AS top_file_id, max(hits) AS top_file_hits
FROM files JOIN spread USING (doc)
GROUP BY doc, folders
HAVING count(*) > 1
