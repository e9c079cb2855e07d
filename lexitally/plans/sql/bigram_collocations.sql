-- Adjacent word pairs that occur five times or more, with their mutual information.
WITH lines AS (
    SELECT doc, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+') AS words
    FROM corpus_lines
),
occurrences AS (
    SELECT doc, unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM lines
    WHERE len(words) > 1
),
pairs AS (
    SELECT first_word, second_word, count(*) AS cnt, count(DISTINCT doc) AS docs
    FROM occurrences
    GROUP BY ALL
)
SELECT *, log2(
    cnt * sum(cnt) OVER ()
    / (sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word))
) AS pmi
FROM pairs
QUALIFY cnt >= 5
