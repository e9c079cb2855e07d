-- The ten best documents for each saved search, by BM25.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
counts AS (
    SELECT doc, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
lengths AS (
    SELECT doc, count(*) AS length FROM tokens GROUP BY doc
),
terms AS (
    SELECT DISTINCT search_id,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM saved_searches
),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS docs,
        (SELECT count(*) FROM lengths) AS all_docs,
        length / (SELECT avg(length) FROM lengths) AS relative_length
    FROM counts JOIN lengths USING (doc)
),
scores AS (
    SELECT search_id, doc, sum(
        ln(1 + (all_docs - docs + 0.5) / (docs + 0.5))
        * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * relative_length))
    ) AS score
    FROM terms JOIN postings USING (word)
    GROUP BY ALL
)
SELECT search_id, (row_number() OVER best_first)::INTEGER AS rank, doc, score
FROM scores
WINDOW best_first AS (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc)
QUALIFY rank <= 10
