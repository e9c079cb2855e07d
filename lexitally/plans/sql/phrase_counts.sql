-- Occurrences of each saved phrase: the places where all its words line up.
WITH lines AS (
    SELECT file_id, row_number() OVER (ORDER BY byte_offset, text) AS line_no,
        regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+') AS words
    FROM (SELECT DISTINCT file_id, byte_offset, text FROM corpus_lines)
),
tokens AS (
    SELECT file_id, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM lines
),
sequence AS (
    SELECT file_id, word, row_number() OVER (PARTITION BY file_id ORDER BY line_no, place) AS pos
    FROM tokens
),
phrases AS (
    SELECT search_id, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+') AS words
    FROM saved_searches
),
parts AS (
    SELECT search_id, len(words) AS length, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM phrases
),
occurrences AS (
    SELECT search_id, file_id, pos - place + 1 AS start
    FROM sequence JOIN parts USING (word)
    GROUP BY search_id, file_id, start, length
    HAVING count(*) = length
)
SELECT search_id, file_id, count(*) AS cnt, min(start) AS first_pos
FROM occurrences
GROUP BY ALL
