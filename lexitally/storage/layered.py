"""Merge-on-read Parquet tables whose update cost scales with the change, not the table size."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from lexitally.functions.literals import isin_literals
from lexitally.operators.joins import broadcast_if_small
from lexitally.storage import filesystem
from lexitally.storage.commits import Commit, CommitLog

MAX_LAYERS = 16
# Compact into a new snapshot once the changes reach this fraction of the base layer's size.
SNAPSHOT_THRESHOLD_RATIO = 0.5
# Skip pruning above this many distinct keys, since the lookup would read most pages anyway.
MAX_PRUNING_KEYS = 1000

_HASH_COLUMN = "_hash"


@dataclass(frozen=True)
class LayeredTable(ABC):
    """A merge-on-read table where each :class:`CommitLog` commit adds one delta layer.

    Readers merge the layers by ``key``. Each layer's files are sorted by a hash of the ``found_by``
    columns (the key by default), so lookups can skip pages using Parquet statistics.
    When there are more than ``MAX_LAYERS`` layers, a commit also compacts the deltas into one layer
    or, if they are large, into a full snapshot that becomes the base for later reads.
    """

    log: CommitLog
    name: str
    schema: str
    key: Sequence[str]
    found_by: Sequence[str] = ()

    def write(self, commit: Commit, changes: DataFrame) -> DataFrame:
        """Write a delta layer to a pending commit and return the rows read back from it."""
        self._write_layer(changes, commit, "changes")
        base_path, *delta_paths = paths = self._paths(commit)
        if len(paths) > MAX_LAYERS:
            base_size, *delta_sizes = (
                filesystem.get_total_size(self.log.spark, path) for path in paths
            )
            if sum(delta_sizes) < SNAPSHOT_THRESHOLD_RATIO * base_size:
                self._write_layer(
                    self._merge(self._stack(delta_paths)), commit, "merged"
                )
            else:
                self._write_layer(
                    self._overlay(base_path, delta_paths), commit, "snapshot"
                )
        return self._stack(paths[-1:]).drop("_layer")

    def read(self, pending_commit: Commit | None = None) -> DataFrame:
        """Return the current rows, including those written to ``pending_commit`` if given."""
        paths = self._paths(pending_commit)
        if len(paths) > 1:
            return self._overlay(paths[0], paths[1:])
        return self._stack(paths).drop("_layer")

    def lookup(
        self, keys: DataFrame, pending_commit: Commit | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys``, a DataFrame of the ``found_by`` columns.

        Only matching rows are shuffled, unless ``keys`` is too large to broadcast.
        """
        hashes = [
            row[0]
            for row in keys.select(self._hash).distinct().take(MAX_PRUNING_KEYS + 1)
        ]
        predicate = (
            isin_literals(_HASH_COLUMN, hashes)
            if len(hashes) <= MAX_PRUNING_KEYS
            else None
        )
        layers_df = self._stack(self._paths(pending_commit), predicate)
        return self._merge(
            layers_df.join(broadcast_if_small(keys), keys.columns, "left_semi")
        )

    @abstractmethod
    def _merge(self, layers_df: DataFrame) -> DataFrame:
        """Merge a union of layers, each tagged with its ``_layer`` index, into the current rows."""

    def _overlay(self, base_path: str, delta_paths: list[str]) -> DataFrame:
        return self._merge(self._stack([base_path, *delta_paths]))

    @property
    def _hash(self) -> Column:
        return F.hash(*self.found_by or self.key)

    def _write_layer(self, df: DataFrame, commit: Commit, layer_type: str) -> None:
        clustered = df.withColumn(_HASH_COLUMN, self._hash).sortWithinPartitions(
            _HASH_COLUMN
        )
        clustered.write.parquet(f"{commit.path}/{self.name}/{layer_type}")

    def _paths(self, pending_commit: Commit | None) -> list[str]:
        """Return the paths of the last snapshot (or first layer) and later deltas, oldest first."""
        paths, found_compacted = [], False
        for commit in reversed(
            self.log.commits + ([pending_commit] if pending_commit else [])
        ):
            table_dir = f"{commit.path}/{self.name}"
            layer_types = filesystem.list_child_names(self.log.spark, table_dir)
            if "snapshot" in layer_types:
                return [f"{table_dir}/snapshot", *paths]
            if not found_compacted or commit.number == 0:
                found_compacted = "merged" in layer_types
                paths.insert(
                    0, f"{table_dir}/{'merged' if found_compacted else 'changes'}"
                )
        return paths

    def _stack(self, paths: list[str], predicate: Column | None = None) -> DataFrame:
        reader = self.log.spark.read.schema(f"{self.schema}, {_HASH_COLUMN} int")
        layers = [reader.parquet(path) for path in paths] or [reader.parquet()]
        tagged = (layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers))
        layers_df = reduce(DataFrame.unionByName, tagged)
        return (layers_df if predicate is None else layers_df.filter(predicate)).drop(
            _HASH_COLUMN
        )


class UpsertTable(LayeredTable):
    """A layered table where the latest rows for a key replace all earlier rows for that key."""

    def _merge(self, layers_df: DataFrame) -> DataFrame:
        layer_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("_layer")))
        return (
            layers_df.withColumn("_age", layer_rank)
            .filter(col("_age") == 1)
            .drop("_age", "_layer")
        )

    def _overlay(self, base_path: str, delta_paths: list[str]) -> DataFrame:
        # While the deltas are small, the anti join avoids shuffling the much larger base layer.
        base_df = self._stack([base_path]).drop("_layer")
        changes = self._stack(delta_paths)
        unchanged = base_df.join(changes, list(self.key), "left_anti")
        return unchanged.unionByName(self._merge(changes)).select(base_df.columns)


class CountTable(LayeredTable):
    """A layered table that sums each count column by key across all layers."""

    def _merge(self, layers_df: DataFrame) -> DataFrame:
        count_cols = layers_df.drop(*self.key, "_layer").columns
        return layers_df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
