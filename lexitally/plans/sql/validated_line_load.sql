-- What became of each day's delivered rows.
WITH outcomes AS (
    SELECT *, CASE
        WHEN text IS NULL THEN 'no_text'
        WHEN row_number() OVER same_place = 1 THEN 'loaded'
        ELSE 'repeat'
    END AS outcome
    FROM corpus_lines
    WINDOW same_place AS (
        PARTITION BY file_id, byte_offset, text IS NULL ORDER BY arrived_at, written_at NULLS LAST
    )
)
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS day,
    count(*) AS received,
    count(*) FILTER (outcome = 'loaded') AS loaded,
    count(*) FILTER (outcome = 'no_text') AS no_text,
    count(*) FILTER (outcome = 'repeat') AS repeats,
    count(*) FILTER (
        outcome = 'loaded' AND epoch_us(arrived_at) - epoch_us(written_at) > 3_600_000_000
    ) AS late,
    count(*) FILTER (outcome = 'loaded' AND written_at IS NULL) AS undated
FROM outcomes
GROUP BY ALL
