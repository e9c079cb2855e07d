-- Each rare word with the nearest trusted word, found by comparing all that are about as long.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT word, count(*) AS cnt, count(DISTINCT doc) AS docs
    FROM tokens
    WHERE NOT regexp_matches(word, '[0-9]')
    GROUP BY word
),
words AS (
    SELECT word, coalesce(cnt, 0) AS cnt, word_no IS NOT NULL AS listed,
           word_no IS NOT NULL OR docs >= 5 AS trusted
    FROM counts FULL JOIN vocabulary USING (word)
),
choices AS (
    SELECT *, length(word) + unnest([-2, -1, 0, 1, 2]) AS reachable FROM words WHERE trusted
),
nearest AS (
    SELECT rare.word, choices.word AS correction,
           levenshtein(rare.word, choices.word)::INTEGER AS distance,
           choices.cnt AS correction_cnt, choices.listed AS in_vocabulary
    FROM words rare JOIN choices ON length(rare.word) = reachable
    WHERE NOT rare.trusted AND distance <= 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rare.word ORDER BY distance, correction_cnt DESC, correction
    )
)
SELECT word, cnt, correction, distance, correction_cnt, in_vocabulary
FROM words LEFT JOIN nearest USING (word)
WHERE NOT trusted
