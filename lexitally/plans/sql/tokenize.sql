-- Every token with its place, and whether it is a vocabulary word.
WITH lines AS (
    SELECT *, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+') AS words
    FROM corpus_lines
),
tokens AS (
    SELECT doc, file_id, byte_offset, generate_subscripts(words, 1)::INTEGER AS pos,
        unnest(words) AS word
    FROM lines
)
SELECT *, word IN (SELECT word FROM vocabulary) AS is_hit
FROM tokens
