-- Each file's best cut, with every cut scored from the counts of every word on both sides.
WITH tokens AS (
    SELECT file_id, byte_offset,
           unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM (SELECT DISTINCT file_id, byte_offset, text FROM corpus_lines)
),
hits AS (
    SELECT file_id, byte_offset, word, count(*) AS cnt
    FROM tokens SEMI JOIN vocabulary USING (word)
    GROUP BY ALL
),
words AS (
    SELECT file_id, byte_offset, sum(cnt) OVER (PARTITION BY file_id, word) AS total,
           coalesce(sum(cnt) OVER from_here, 0) AS late,
           total - late AS early
    FROM (SELECT DISTINCT file_id, byte_offset FROM hits)
    JOIN (SELECT DISTINCT file_id, word FROM hits) USING (file_id)
    LEFT JOIN hits USING (file_id, byte_offset, word)
    WINDOW from_here AS (PARTITION BY file_id, word ORDER BY byte_offset DESC)
),
sides AS (
    SELECT *, sum(early) OVER cut AS hits_before, sum(late) OVER cut AS hits_after
    FROM words
    WINDOW cut AS (PARTITION BY file_id, byte_offset)
),
cuts AS (
    SELECT file_id, byte_offset, hits_before::BIGINT AS hits_before,
           hits_after::BIGINT AS hits_after,
           2 * sum(
               early * ln(greatest(early, 1) * (hits_before + hits_after) / (hits_before * total))
               + late * ln(greatest(late, 1) * (hits_before + hits_after) / (hits_after * total))
           ) AS score
    FROM sides
    WHERE least(hits_before, hits_after) >= 50
    GROUP BY ALL
)
SELECT *
FROM cuts
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY round(score, 4) DESC, byte_offset) = 1
