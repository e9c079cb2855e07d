-- Watched words with five words of context on each side.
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
entries AS (
    SELECT DISTINCT list_name, lower(trim(entry, ' ')) AS word
    FROM word_lists
    WHERE regexp_full_match(lower(trim(replace(entry, 'İ', '?'), ' ')), '[a-z0-9]+')
        AND list_name = 'watch'
)
SELECT file_id, pos, word,
    coalesce(string_agg(word, ' ') OVER (reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
        AS left_words,
    coalesce(string_agg(word, ' ') OVER (reading ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
        AS right_words
FROM sequence
WINDOW reading AS (PARTITION BY file_id ORDER BY pos)
QUALIFY word IN (SELECT word FROM entries)
