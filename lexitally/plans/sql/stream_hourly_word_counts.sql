-- Hits per UTC hour of writing, on time and late.
WITH lines AS (
    SELECT text, date_trunc('hour', make_timestamp(epoch_us(written_at))) AS hour_start,
        epoch_us(arrived_at) - epoch_us(written_at) > 3_600_000_000 AS late
    FROM corpus_lines
    WHERE written_at IS NOT NULL
),
tokens AS (
    SELECT hour_start, late,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM lines
)
SELECT hour_start, word, count(*) FILTER (NOT late) AS cnt, count(*) FILTER (late) AS late_cnt
FROM tokens JOIN vocabulary USING (word)
GROUP BY ALL
