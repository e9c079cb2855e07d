-- Every occurrence of a vocabulary word.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
)
SELECT doc, word
FROM tokens JOIN vocabulary USING (word)
