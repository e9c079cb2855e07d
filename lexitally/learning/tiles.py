"""A tiled document-word matrix for models whose factors may not fit on one machine.

Entries are partitioned into tiles of bounded size. Most documents fit in one tile; very large ones
are split across tiles. Factors are DataFrames of ``node`` and ``vector``, where a node is a
zero-based word index or a negative document number. Tiles share most of their words, so they are
grouped into bands with a fixed partitioning. Each pass sends a band only the vectors of its own
nodes, once, and sums the bands' results by node.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
)

from lexitally.operators.joins import fits_broadcast, salted_join
from lexitally.operators.matrices import SparseRows, from_matrix, to_matrix
from lexitally.operators.ordering import add_row_numbers
from lexitally.operators.vectors import with_document_columns, with_word_columns
from lexitally.session import forced_settings, parallel_tasks
from lexitally.storage.scratch import checkpoint, store

TILE_ENTRIES = 1 << 20
# Below this size, a tile's startup overhead exceeds its compute time.
MIN_TILE_ENTRIES = 1 << 16
BAND_TILES = 16

_TILE_SCHEMA = (
    "tile int, nodes array<long>, is_part array<boolean>,"
    " lengths array<int>, columns array<int>, values array<double>"
)

# Takes a tile's entries, a mask of rows that are partial documents, the row vectors and the column
# vectors. Returns the tile's row and column contributions, with None for a side that has none.
TileFunction = Callable[
    [SparseRows, np.ndarray, np.ndarray, np.ndarray],
    tuple[np.ndarray | None, np.ndarray | None],
]


class TiledMatrix:
    """A distributed sparse matrix with one ``value`` per document and dictionary word.

    Args:
        counts: Counts per document and word.
        dictionary: A stored result of :func:`~lexitally.operators.vectors.build_dictionary`.
        value: Expression for a matrix entry, over the columns of ``counts`` and ``dictionary``.

    Attributes:
        documents: The ``node`` of every ``doc`` that has an entry.
        has_parts: Whether any document is too large for one tile.
    """

    def __init__(self, counts: DataFrame, dictionary: DataFrame, value: Column):
        entry_cols = "doc", col("index").alias("word"), value.alias("value")
        if fits_broadcast(dictionary):
            entries = counts.join(broadcast(dictionary), "word").select(*entry_cols)
        else:
            entries = store(with_word_columns(counts, dictionary).select(*entry_cols))
        lengths = entries.groupBy("doc").agg(count("*").alias("distinct_words"))
        numbered = add_row_numbers(lengths, ["doc"], "node")
        self.documents = store(numbered.withColumn("node", -col("node")))
        n_entries = self.documents.agg(F.sum("distinct_words")).first()[0]
        parallelism = min(
            parallel_tasks(counts.sparkSession), n_entries // MIN_TILE_ENTRIES
        )
        n_tiles = max(parallelism, math.ceil(n_entries / TILE_ENTRIES))
        self._bands = max(parallelism, math.ceil(n_tiles / BAND_TILES))

        n_parts = ceil(col("distinct_words") / TILE_ENTRIES)
        self.has_parts = not self.documents.filter(n_parts > 1).isEmpty()
        tile_id = pmod(col("node") + col("word") % n_parts, lit(n_tiles)).cast("int")
        if fits_broadcast(self.documents):
            entries = entries.join(broadcast(self.documents), "doc")
        else:
            entries = with_document_columns(entries, self.documents)
        assigned = entries.select(
            tile_id.alias("tile"),
            "node",
            "word",
            "value",
            (n_parts > 1).alias("is_part"),
        )
        tiles = (
            assigned.repartitionById(n_tiles, "tile")
            .groupBy("tile")
            .applyInArrow(_pack_tile, _TILE_SCHEMA)
        )
        tiles = self._in_bands(tiles.withColumn("band", col("tile") % self._bands))
        # Disable AQE: checkpointing an adaptive plan loses its partitioning, forcing another shuffle.
        with forced_settings(
            counts.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            self._tiles = checkpoint(tiles.sortWithinPartitions("band", "tile"))
        routes = self._tiles.select("band", explode("nodes").alias("node"))
        self._routes = store(routes.distinct())

    def apply(self, factors: DataFrame, width: int, tile_fn: TileFunction) -> DataFrame:
        """Apply ``tile_fn`` to every tile, sum the results by node and checkpoint them.

        Both ``factors`` and the result have the columns ``node``, ``vector`` and ``bands`` (the
        node's band count). Nodes missing from ``factors`` default to a zero vector.
        """
        routed = salted_join(
            self._routes, factors, ["node"], fact_rows="bands", spread_by="band"
        )
        routed = self._in_bands(routed.select("band", "node", "vector"))

        def process_band(tiles: pa.Table, band_factors: pa.Table) -> pa.Table:
            return _run_band(tile_fn, width, tiles, band_factors)

        cogrouped = self._tiles.groupBy("band").cogroup(routed.groupBy("band"))
        partial_sums = cogrouped.applyInArrow(
            process_band, "node long, vector array<double>"
        ).groupBy("node")
        sum_exprs = ", ".join(f"sum(vector[{i}])" for i in range(width))
        vector = expr(f"array({sum_exprs})").alias("vector")
        return checkpoint(partial_sums.agg(vector, count("*").alias("bands")))

    def word_factors(self, dictionary: DataFrame, vector: Column) -> DataFrame:
        """Build a factor table by evaluating ``vector`` on each dictionary row."""
        bands = least("docs", lit(self._bands)).alias("bands")
        return dictionary.select(
            col("index").alias("node"), vector.alias("vector"), bands
        )

    def _in_bands(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._bands, "band")


def seeded_random_vector(key: str, width: int) -> Column:
    """Return a deterministic pseudo-random vector in [-1, 1], seeded by the ``key`` column."""
    return expr(
        f"transform(sequence(1, {width}), n -> xxhash64({key}, n) / power(2, 63))"
    )


def _pack_tile(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("node", "ascending"), ("word", "ascending")])
    documents, row_starts, lengths = np.unique(
        entries["node"], return_index=True, return_counts=True
    )
    words, columns = np.unique(entries["word"], return_inverse=True)
    arrays = {
        "nodes": np.concatenate([documents, words]),
        "is_part": entries["is_part"].to_numpy()[row_starts],
        "lengths": lengths.astype(np.int32),
        "columns": columns.astype(np.int32),
        "values": entries["value"].to_numpy().astype(float),
    }
    return pa.table(
        {"tile": entries["tile"][:1], **{name: [a] for name, a in arrays.items()}}
    )


def _run_band(
    tile_fn: TileFunction, width: int, tiles: pa.Table, band_factors: pa.Table
) -> pa.Table:
    all_nodes = np.unique(tiles["nodes"].combine_chunks().flatten())
    vectors, sums = np.zeros((2, len(all_nodes), width))
    is_updated = np.zeros(len(all_nodes), bool)
    if len(band_factors):
        vectors[np.searchsorted(all_nodes, band_factors["node"])] = to_matrix(
            band_factors["vector"]
        )
    for tile in range(len(tiles)):
        nodes, is_part, lengths, *entries = (
            tiles[name][tile].values.to_numpy(zero_copy_only=False)
            for name in ("nodes", "is_part", "lengths", "columns", "values")
        )
        rows = SparseRows(
            len(lengths), np.repeat(np.arange(len(lengths)), lengths), *entries
        )
        axis_indices = np.split(np.searchsorted(all_nodes, nodes), [rows.height])
        for indices, update in zip(
            axis_indices,
            tile_fn(rows, is_part, *(vectors[indices] for indices in axis_indices)),
        ):
            if update is not None:
                sums[indices] += update
                is_updated[indices] = True
    return pa.table(
        {"node": all_nodes[is_updated], "vector": from_matrix(sums[is_updated])}
    )
