-- All words by frequency.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
words AS (
    SELECT word, count(*) AS cnt, count(DISTINCT doc) AS docs FROM tokens GROUP BY word
)
SELECT word, cnt, docs, row_number() OVER by_frequency AS rank,
    sum(cnt) OVER by_frequency / sum(cnt) OVER () AS cumulative_share,
    word IN (SELECT word FROM vocabulary) AS in_vocabulary
FROM words
WINDOW by_frequency AS (ORDER BY cnt DESC, word)
