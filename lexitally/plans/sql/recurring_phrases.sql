-- Phrases of five documents or more, grown a token at a time, whose neighbours vary on both sides.
WITH RECURSIVE lines AS (
    SELECT doc, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+') AS words
    FROM corpus_lines
),
places AS (
    SELECT doc, words, unnest(range(1, len(words) - 1)) AS start, 2 AS size
    FROM lines
    UNION ALL
    SELECT doc, words, start, size + 1
    FROM places
    WHERE start + size <= len(words)
    QUALIFY count(DISTINCT doc) OVER (PARTITION BY words[start : start + size]) >= 5
),
occurrences AS (
    SELECT doc, size, array_to_string(words[start : start + size - 1], ' ') AS phrase,
           words[start - 1] AS previous, words[start + size] AS next
    FROM places
    WHERE size >= 3
)
SELECT phrase, size, count(*) AS cnt, count(DISTINCT doc) AS docs
FROM occurrences
GROUP BY phrase, size
HAVING (count(previous) < count(*) OR count(DISTINCT previous) > 1)
   AND (count(next) < count(*) OR count(DISTINCT next) > 1)
