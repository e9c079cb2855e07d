-- Counts over the distinct lines.
WITH lines AS (
    SELECT DISTINCT doc, file_id, byte_offset, text FROM corpus_lines
),
tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM lines
)
SELECT doc, word, count(*) AS cnt
FROM tokens JOIN vocabulary USING (word)
GROUP BY ALL
