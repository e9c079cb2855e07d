"""Assign topics to unlabelled documents using k-means on feature-hashed text embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, xxhash64

from lexitally.learning.centres import (
    compute_cluster_means,
    relative_squared_distances,
    seed_centres,
)
from lexitally.llm.arrays import text_chunk_slices, utf8_bytes
from lexitally.llm.word_hashes import WordSpans
from lexitally.operators.matrices import from_matrix, to_matrix

PORTION_BYTES = 1 << 20
DIMENSIONS = 64
MIN_WORD_BYTES, STEM_BYTES = 5, 7
# K-means stops when the explained fraction of the embeddings' unit norm improves by less than this.
TOLERANCE = 1e-3


def embed_text(text: Column) -> Column:
    """Embed text as a unit vector by signed feature hashing of stems (Weinberger et al., 2009).

    Short words carry little topic signal and are ignored. A text with no remaining words,
    including a null or empty text, maps to the zero vector.
    """

    @arrow_udf("array<float>")
    def embed_batch(texts: pa.Array) -> pa.Array:
        chunk_counts = [
            _signed_hash_counts(texts[chunk])
            for chunk in text_chunk_slices(texts, PORTION_BYTES)
        ]
        counts = np.concatenate(chunk_counts, dtype=np.float32)
        return from_matrix(
            counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        )

    return embed_batch(make_valid_utf8(coalesce(text, lit(""))))


def cluster_topics(documents: DataFrame, embeddings: Column, n_topics: int) -> Column:
    """Run k-means on all rows of a materialized DataFrame and return each row's cluster id.

    Yields fewer than ``n_topics`` topics if there are fewer distinct embeddings. Duplicate rows
    get the same topic.
    """
    vectors = documents.select(
        xxhash64("doc_id", embeddings), embeddings.cast("array<double>")
    )
    vectors = vectors.toDF("doc", "vector")
    if vectors.isEmpty():
        return lit(0)
    centroids, explained, gain = seed_centres(vectors, "vector", n_topics), 0.0, 1.0
    while gain > TOLERANCE:
        sizes, centroids = compute_cluster_means(vectors, "vector", centroids)
        gain = np.average(np.square(centroids).sum(axis=1), weights=sizes) - explained
        explained += gain

    @arrow_udf("int")
    def assign_cluster(batch: pa.Array) -> pa.Array:
        return pa.array(
            relative_squared_distances(to_matrix(batch), centroids).argmin(axis=1),
            pa.int32(),
        )

    return assign_cluster(embeddings)


def _signed_hash_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    lowercased = data | np.uint8(0x20)
    words = WordSpans(
        lowercased, offsets, (lowercased - np.uint8(ord("a")) < 26) | (data >= 0x80)
    )
    stem_hashes = words.prefix_hashes(STEM_BYTES).view(np.int64)
    row_offsets = np.repeat(np.arange(len(texts)), np.diff(words.offsets)) * DIMENSIONS
    signs = np.sign(stem_hashes) * (words.lengths >= MIN_WORD_BYTES)
    counts = np.bincount(
        row_offsets + stem_hashes % DIMENSIONS, signs, len(texts) * DIMENSIONS
    )
    return counts.reshape(-1, DIMENSIONS)
