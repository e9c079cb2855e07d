-- Each vocabulary word's sum, documents, maximum and frequency.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT word, coalesce(sum(cnt), 0)::BIGINT AS total, count(doc) AS docs,
    coalesce(max(cnt), 0) AS max_cnt,
    1e6 * total / (SELECT nullif(count(*), 0) FROM tokens) AS per_million
FROM vocabulary LEFT JOIN counts USING (word)
GROUP BY word
