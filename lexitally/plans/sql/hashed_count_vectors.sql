-- Sparse vectors over CRC-32 slots, with the checksum worked out bit by bit.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
bits AS (
    SELECT word,
        [(ascii(word[n // 8 + 1])::BIGINT >> (n % 8)) & 1 FOR n IN range(8 * length(word))] AS bits
    FROM (SELECT DISTINCT word FROM tokens)
),
slots AS (
    SELECT word, xor(4294967295, list_reduce(
        list_prepend(4294967295, bits),
        lambda crc, digit: xor(crc >> 1, 3988292384 * (xor(crc, digit) & 1))
    )) % 262144 AS slot
    FROM bits
),
counts AS (
    SELECT doc, slot::INTEGER AS slot, count(*) AS cnt
    FROM tokens JOIN slots USING (word)
    GROUP BY ALL
)
SELECT doc, list(slot ORDER BY slot) AS slots, list(cnt ORDER BY slot) AS counts
FROM counts
GROUP BY doc
