"""DuckDB reference queries that define the expected output of jobs expressible in SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
"""

INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
  SELECT doc_id,
         coalesce(text, '') AS whole,
         regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
         list_transform(
           [1, 9, 17, 25], lambda i: ('0x' || substr(sha256(concat('42:', doc_id)), i, 8))::BIGINT
         ) AS draws
  FROM documents
), cut AS (
  SELECT *,
         len(units) AS n,
         least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
         greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut
  FROM drawn
), parts AS (
  SELECT doc_id, whole, n,
         CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
              WHEN draws[4] % 100 < 80 THEN 'spm'
              ELSE 'psm' END AS form,
         coalesce(array_to_string(units[1 : first_cut], ''), '') AS prefix,
         coalesce(array_to_string(units[first_cut + 1 : second_cut], ''), '') AS middle,
         coalesce(array_to_string(units[second_cut + 1 : n], ''), '') AS suffix
  FROM cut
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""

# DuckDB has no CRC-32, so it is computed bit by bit. 3988292384 is its reversed polynomial.
IMPORTANCE_RANKS_SQL = r"""
WITH texts AS (
  SELECT doc_id, text, false AS is_target FROM documents
  UNION ALL
  SELECT NULL, text, true FROM benchmark
), occurrences AS (
  SELECT doc_id, is_target,
         unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
         )) AS word
  FROM texts
), spelled AS (
  SELECT word,
         list_transform(
           range(8 * strlen(word)),
           lambda i: (('0x' || substr(hex(word), i // 8 * 2 + 1, 2))::BIGINT >> (i % 8)) & 1
         ) AS bits
  FROM (SELECT DISTINCT word FROM occurrences)
), buckets AS (
  SELECT word,
         xor(
           list_reduce(bits, lambda c, b: xor(c >> 1, (xor(c, b) & 1) * 3988292384), 4294967295),
           4294967295
         ) % 10000 AS bucket
  FROM spelled
), features AS (
  SELECT doc_id, is_target, bucket FROM occurrences JOIN buckets USING (word)
), counts AS (
  SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
  FROM features
  GROUP BY bucket
), gains AS (
  SELECT bucket,
         floor(
           1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))
         )::BIGINT AS gain
  FROM counts
), weighed AS (
  SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
         ('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT::DOUBLE AS draw
  FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
  GROUP BY doc_id
), scored AS (
  SELECT doc_id, n_features, weight,
         weight + floor(-1000 * ln(-ln((draw + 0.5) / 4294967296)))::BIGINT AS score
  FROM weighed
), drawn AS (
  SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
  FROM scored
  WHERE n_features >= 20
  QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
"""
