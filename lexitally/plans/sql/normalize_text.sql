-- Every line lowercased, with all that is not part of a token blanked out.
SELECT doc, file_id, byte_offset,
    regexp_replace(lower(replace(text, 'İ', 'i ')), '[^a-z0-9 ]', ' ', 'g') AS text
FROM corpus_lines
