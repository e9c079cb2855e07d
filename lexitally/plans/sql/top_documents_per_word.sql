-- The ten documents that use each word most.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY cnt DESC, doc))::INTEGER AS rank,
    doc, cnt, cnt / sum(cnt) OVER (PARTITION BY word) AS share
FROM counts
QUALIFY rank <= 10
