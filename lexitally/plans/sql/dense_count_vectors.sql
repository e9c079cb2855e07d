-- Each document's count of every vocabulary word, in declared order.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
cells AS (
    SELECT doc, word, coalesce(cnt, 0) AS cnt
    FROM (
        SELECT doc, unnest((SELECT list(word) FROM vocabulary)) AS word
        FROM (SELECT DISTINCT doc FROM corpus_lines)
    )
    LEFT JOIN counts USING (doc, word)
)
SELECT doc, list(cnt ORDER BY word_no) AS counts, sum(cnt)::BIGINT AS hits
FROM cells JOIN vocabulary USING (word)
GROUP BY doc
