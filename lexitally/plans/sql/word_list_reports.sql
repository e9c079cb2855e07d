-- One word-distribution report per word list.
WITH tokens AS (
    SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]+')) AS word
    FROM corpus_lines
),
entries AS (
    SELECT DISTINCT list_name, lower(trim(entry, ' ')) AS word
    FROM word_lists
    WHERE regexp_full_match(lower(trim(replace(entry, 'İ', '?'), ' ')), '[a-z0-9]+')
),
counts AS (
    SELECT list_name, doc, word, count(*) AS cnt
    FROM tokens JOIN entries USING (word)
    GROUP BY ALL
),
maxima AS (
    SELECT list_name, word, max(cnt) AS cnt FROM counts GROUP BY ALL
),
report AS (
    SELECT list_name, doc,
        doc || ' ' || string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word) AS line
    FROM counts
    GROUP BY list_name, doc
    UNION ALL
    SELECT list_name, NULL,
        concat_ws(' ', 'Total', string_agg(word || ',' || cnt, ' ' ORDER BY cnt DESC, word))
    FROM (SELECT DISTINCT list_name FROM word_lists) LEFT JOIN maxima USING (list_name)
    GROUP BY list_name
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY doc NULLS LAST) AS line_no,
    line
FROM report
