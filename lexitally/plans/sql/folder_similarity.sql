-- Shared words and cosine of every two folders.
WITH tokens AS (
    SELECT folder, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT folder, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
folders AS (
    SELECT folder, count(*) AS words, sqrt(sum(cnt ^ 2)) AS norm FROM counts GROUP BY folder
),
common AS (
    SELECT a.folder AS folder_a, b.folder AS folder_b, count(*) AS shared, sum(a.cnt * b.cnt) AS dot
    FROM counts AS a JOIN counts AS b ON a.word = b.word AND a.folder < b.folder
    GROUP BY ALL
)
SELECT a.folder AS folder_a, b.folder AS folder_b, coalesce(shared, 0) AS shared_words,
    shared_words / (a.words + b.words - shared_words) AS jaccard,
    coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM folders AS a
JOIN folders AS b ON a.folder < b.folder
LEFT JOIN common ON folder_a = a.folder AND folder_b = b.folder
