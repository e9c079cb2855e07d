-- New words per day of writing.
WITH tokens AS (
    SELECT make_timestamp(epoch_us(written_at))::DATE AS day,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
    WHERE written_at IS NOT NULL
),
first_days AS (
    SELECT word, min(day) AS first_day FROM tokens GROUP BY word
),
days AS (
    SELECT day, count(*) AS tokens, count(DISTINCT word) AS distinct_words,
        count(DISTINCT word) FILTER (day = first_day) AS new_words
    FROM tokens JOIN first_days USING (word)
    GROUP BY day
)
SELECT *, (sum(tokens) OVER (ORDER BY day))::BIGINT AS tokens_so_far,
    (sum(new_words) OVER (ORDER BY day))::BIGINT AS words_so_far
FROM days
