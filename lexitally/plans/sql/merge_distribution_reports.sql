-- What merging the folders' reports must give: a direct count of the text.
WITH tokens AS (
    SELECT folder, doc,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
    WHERE NOT regexp_matches(doc, '[\r\n]| [a-z0-9]+,[0-9]+$')
)
SELECT doc, word, count(*) AS cnt, count(DISTINCT folder) AS reports
FROM tokens JOIN vocabulary USING (word)
GROUP BY ALL
