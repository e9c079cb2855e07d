-- Word counts by every subset of folder, genre and decade.
WITH tokens AS (
    SELECT doc, folder,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
hits AS (
    SELECT *, (floor(pub_year / 10) * 10)::INTEGER AS decade
    FROM tokens JOIN vocabulary USING (word) LEFT JOIN doc_catalog USING (doc)
),
per_document AS (
    SELECT grouping(folder, genre, decade)::INTEGER AS level, folder, genre, decade, word, doc,
        count(*) AS cnt
    FROM hits
    GROUP BY word, doc, CUBE (folder, genre, decade)
)
SELECT level, folder, genre, decade, word,
    sum(cnt)::BIGINT AS cnt, count(*) AS docs, max(cnt) AS max_cnt
FROM per_document
GROUP BY ALL
