-- Runs of three or more watched words with no gap of over half an hour.
WITH tokens AS (
    SELECT doc, epoch_us(written_at) AS micros,
        unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
    WHERE written_at IS NOT NULL
),
entries AS (
    SELECT DISTINCT list_name, lower(trim(entry, ' ')) AS word
    FROM word_lists
    WHERE regexp_full_match(lower(trim(replace(entry, 'İ', '?'), ' ')), '[a-z0-9]+')
        AND list_name = 'watch'
),
gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY doc ORDER BY micros) AS gap
    FROM tokens JOIN entries USING (word)
),
bursts AS (
    SELECT *, count(*) FILTER (gap > 1_800_000_000) OVER (PARTITION BY doc ORDER BY micros) AS burst
    FROM gaps
)
SELECT doc, make_timestamp(min(micros)) AS first_at, make_timestamp(max(micros)) AS last_at,
    count(*) AS matches, count(DISTINCT word) AS words
FROM bursts
GROUP BY doc, burst
HAVING count(*) >= 3
