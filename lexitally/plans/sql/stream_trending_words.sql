-- The ten words of highest lift in each sliding 24-hour window.
WITH tokens AS (
    SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(written_at))) AS slot,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
    WHERE written_at IS NOT NULL
),
windowed AS (
    SELECT slot - to_hours(unnest([0, 6, 12, 18])) AS window_start, word FROM tokens
),
counts AS (
    SELECT window_start, word, count(*) AS cnt
    FROM windowed
    GROUP BY ALL
),
earlier AS (
    SELECT window_start + INTERVAL 24 HOUR AS window_start, word, cnt AS earlier_cnt FROM counts
),
lifts AS (
    SELECT *, coalesce(earlier_cnt, 0) AS previous_cnt, (cnt + 10) / (previous_cnt + 10) AS lift
    FROM counts LEFT JOIN earlier USING (window_start, word)
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY lift DESC, word))::INTEGER AS rank,
    word, cnt, previous_cnt, lift
FROM lifts
QUALIFY rank <= 10
