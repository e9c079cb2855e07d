-- Each word's figures at the end of each day, by recounting up to that day.
WITH lines AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS day FROM corpus_lines
),
tokens AS (
    SELECT day, doc,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM lines
),
counts AS (
    SELECT day, doc, word, count(*) AS cnt
    FROM tokens JOIN vocabulary USING (word)
    GROUP BY ALL
),
so_far AS (
    SELECT days.day, doc, word, sum(cnt) AS cnt
    FROM (SELECT DISTINCT day FROM lines) AS days JOIN counts ON counts.day <= days.day
    GROUP BY ALL
)
SELECT day, word, sum(cnt)::BIGINT AS total, count(*) AS docs, max(cnt)::BIGINT AS max_cnt
FROM so_far
GROUP BY ALL
