-- Each genre's fifty most overused words, by log-likelihood.
WITH tokens AS (
    SELECT genre, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines JOIN doc_catalog USING (doc)
    WHERE genre IS NOT NULL
),
counts AS (
    SELECT genre, word, count(*) AS cnt
    FROM tokens
    GROUP BY ALL
),
sides AS (
    SELECT *, (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS other_cnt,
        sum(cnt) OVER (PARTITION BY genre) AS size,
        sum(cnt) OVER () - size AS other_size,
        (cnt + other_cnt) / (size + other_size) AS rate
    FROM counts
),
scored AS (
    SELECT *, 2 * (
        cnt * ln(cnt / (size * rate))
        + if(other_cnt > 0, other_cnt * ln(other_cnt / (other_size * rate)), 0)
    ) AS keyness
    FROM sides
    WHERE cnt * other_size > other_cnt * size
)
SELECT genre,
    (row_number() OVER (PARTITION BY genre ORDER BY round(keyness, 4) DESC, word))::INTEGER AS rank,
    word, cnt, other_cnt, keyness
FROM scored
QUALIFY rank <= 50
