"""Average-linkage hierarchical clustering of authors, with bootstrap support for each branch.

Each replicate resamples every author's documents with replacement (Felsenstein, 1985). To limit
skew, documents are numbered and split into blocks, which spreads a prolific author over many tasks.
A block's sample count is found by recursively bisecting the author's range, with a binomial split
that every block in the range can reproduce from the same seed. The blocks therefore produce one
exact resample without coordination. Each replicate's tree is then built within a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from lexitally.operators.joins import salted_join
from lexitally.operators.matrices import to_matrix
from lexitally.operators.ordering import add_row_numbers
from lexitally.session import parallel_tasks, get_shuffle_partitions
from lexitally.storage.scratch import store

BLOCK_DOCUMENTS = 4096
HEIGHT_DECIMALS = 9

_OBSERVED_REPLICATE = 0


def build_author_tree(
    documents: DataFrame, n_replicates: int = 400, seed: int = 0
) -> DataFrame:
    """Return one row per cluster merge, with ``step``, ``authors``, ``height`` and ``support``.

    Authors are compared by the L1 distance between their relative word frequencies. Support is the
    fraction of replicates that contain the same cluster; with 400 replicates its standard error is
    at most 0.025. The result is empty for fewer than two authors. Each task holds the full distance
    matrix in memory, which scales to a few thousand authors.

    Args:
        documents: Rows with ``doc``, ``author_id`` and a dense, nonzero ``counts`` vector.
    """
    spark = documents.sparkSession
    author_counts = bootstrap_author_counts(documents, n_replicates, seed)
    profiles = author_counts.repartition(
        min(n_replicates + 1, parallel_tasks(spark)), "replicate"
    )
    schema = "replicate int, step int, authors array<bigint>, height double"
    merges = store(profiles.groupBy("replicate").applyInArrow(_build_tree, schema))

    is_observed = col("replicate") == _OBSERVED_REPLICATE
    support = merges.groupBy("authors").agg(
        (count_if(~is_observed) / n_replicates).alias("support")
    )
    observed = merges.filter(is_observed).join(support, "authors")
    return observed.select("step", "authors", "height", "support")


def bootstrap_author_counts(
    documents: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    """Sum ``cnt`` by ``replicate``, ``author_id`` and ``word``. Replicate 0 is the observed data."""
    documents = store(documents.select("author_id", "doc", "counts"))
    docs_per_author = store(
        documents.groupBy("author_id").agg(count("*").alias("size"))
    )
    numbered = add_row_numbers(documents, ["doc"], "number", within=["author_id"]).drop(
        "doc"
    )
    blocks = numbered.withColumn("block", expr(f"(number - 1) div {BLOCK_DOCUMENTS}"))
    blocks = salted_join(
        blocks, docs_per_author, ["author_id"], fact_rows="size", spread_by="block"
    )

    def aggregate_block(rows: pa.Table) -> pa.Table:
        author_id, block, size = (
            rows[name][0].as_py() for name in ("author_id", "block", "size")
        )
        counts = to_matrix(rows.sort_by("number")["counts"]).astype(float)
        weights = draw_bootstrap_weights(
            [seed, author_id % 2**64], size, block, n_replicates
        )
        sums = np.vstack([np.ones(len(counts)), weights]) @ counts
        replicate_ids, word_ids = np.int32(np.nonzero(sums))
        columns = (
            replicate_ids,
            np.full(len(word_ids), author_id),
            word_ids,
            np.int64(sums[replicate_ids, word_ids]),
        )
        return pa.table(list(columns), names=["replicate", "author_id", "word", "cnt"])

    group_keys = ["author_id", "block"]
    schema = "replicate int, author_id bigint, word int, cnt bigint"
    repartitioned = blocks.repartition(
        get_shuffle_partitions(documents.sparkSession), *group_keys
    )
    partial_counts = repartitioned.groupBy(group_keys).applyInArrow(
        aggregate_block, schema
    )
    return partial_counts.groupBy("replicate", "author_id", "word").agg(
        F.sum("cnt").alias("cnt")
    )


def draw_bootstrap_weights(
    seed: list[int], size: int, block: int, n_replicates: int
) -> np.ndarray:
    """Return per-replicate sample counts for one block's documents, out of ``size`` in total."""
    start = 0
    stop = size
    n_draws = np.full(n_replicates, size)
    while True:
        rng = np.random.default_rng([*seed, start, stop])
        n_documents = stop - start
        if n_documents <= BLOCK_DOCUMENTS:
            return rng.multinomial(n_draws, np.full(n_documents, 1 / n_documents))
        middle = start + -(-n_documents // BLOCK_DOCUMENTS) // 2 * BLOCK_DOCUMENTS
        n_left_draws = rng.binomial(n_draws, (middle - start) / n_documents)
        if block * BLOCK_DOCUMENTS < middle:
            stop, n_draws = middle, n_left_draws
        else:
            start, n_draws = middle, n_draws - n_left_draws


def average_linkage(distances: np.ndarray) -> Iterator[tuple[list[int], float]]:
    """Yield the members and the mean distance of each cluster merge.

    A cluster is indexed by its first member, so taking the first tied pair in the matrix selects
    the lexicographically smallest member list. Row minima are cached and recomputed only when
    stale.
    """
    distances, indices = distances.copy(), np.arange(len(distances))
    rounded = np.where(
        indices[:, None] < indices, distances.round(HEIGHT_DECIMALS), np.inf
    )
    clusters = [[index] for index in indices.tolist()]
    row_minima = rounded.min(axis=1)
    for _ in indices[1:]:
        a = row_minima.argmin()
        b = rounded[a].argmin()
        sizes, clusters[a] = (len(clusters[a]), len(clusters[b])), sorted(
            clusters[a] + clusters[b]
        )
        yield clusters[a], distances[a, b]

        stale = np.isfinite(row_minima) & (rounded[:, [a, b]].min(axis=1) == row_minima)
        distances[a] = distances[:, a] = np.average(
            distances[[a, b]], axis=0, weights=sizes
        )
        distances[b] = distances[:, b] = rounded[b] = rounded[:, b] = row_minima[b] = (
            np.inf
        )
        merged_distances = distances[a].round(HEIGHT_DECIMALS)
        rounded[:a, a], rounded[a, a + 1 :] = (
            merged_distances[:a],
            merged_distances[a + 1 :],
        )
        row_minima[stale] = rounded[stale].min(axis=1)


def _build_tree(rows: pa.Table) -> pa.Table:
    author_ids, author_indices = np.unique(
        rows["author_id"].to_numpy(), return_inverse=True
    )
    word_ids = rows["word"].to_numpy()
    frequencies = np.zeros((len(author_ids), word_ids.max() + 1))
    frequencies[author_indices, word_ids] = rows["cnt"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    merges = list(
        average_linkage(
            np.stack(
                [np.abs(frequencies - profile).sum(axis=1) for profile in frequencies]
            )
        )
    )
    return pa.table(
        {
            "replicate": pa.repeat(rows["replicate"][0], len(merges)),
            "step": pa.array(range(1, len(author_ids)), pa.int32()),
            "authors": pa.array(
                [author_ids[members] for members, _ in merges], pa.list_(pa.int64())
            ),
            "height": pa.array([height for _, height in merges], pa.float64()),
        }
    )
