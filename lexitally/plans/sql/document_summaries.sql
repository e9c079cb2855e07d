-- Each document's summary, with the gain of every line computed anew for each pick.
WITH RECURSIVE lines AS (
    SELECT doc, text, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+') AS words
    FROM corpus_lines
),
tokens AS (
    SELECT *
    FROM (SELECT doc, text, len(words)::INTEGER AS size, unnest(words) AS word FROM lines)
    ANTI JOIN vocabulary USING (word)
),
weights AS (SELECT doc, word, count(*) AS weight FROM tokens GROUP BY ALL),
offers AS (SELECT DISTINCT * FROM tokens JOIN weights USING (doc, word) WHERE size <= 50),
picks AS (
    SELECT doc, 0 AS pick_no, '' AS text, 0 AS size, 0::BIGINT AS gain, 50 AS room,
           []::VARCHAR[] AS covered, sum(weight) AS total
    FROM weights
    GROUP BY doc
    UNION ALL
    SELECT doc, pick_no + 1, o.text, o.size, sum(weight), room - o.size,
           covered || list(word), total
    FROM picks JOIN offers o USING (doc)
    WHERE o.size <= room AND NOT list_contains(covered, word)
    GROUP BY doc, pick_no, o.text, o.size, room, covered, total
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY sum(weight) DESC, o.size, o.text) = 1
)
SELECT doc, pick_no, text, size, gain,
       sum(gain) OVER (PARTITION BY doc ORDER BY pick_no) / total AS coverage
FROM picks
WHERE pick_no > 0
