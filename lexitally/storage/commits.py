"""Commit log for incrementally updated outputs, stored as atomically committed directories."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexitally.storage import filesystem

_FOLDER_NAME = re.compile(r"(?P<number>\d{8})_(?P<label>.+)_[0-9a-f]{12}")
# Splits a path inside a commit into the log root, the commit directory and the remaining subpath.
PATH_IN_COMMIT = r"(?s)\A(.*)/(\d{8}_[^/]+_[0-9a-f]{12})(/.*|)\z"


@dataclass(frozen=True)
class Commit:
    """An entry in a :class:`CommitLog`. The label records how far the input has been processed."""

    number: int
    label: str
    path: str


class CommitLog:
    """Numbered directories under one root, each considered committed once it has a success marker.

    Each attempt writes to a unique directory and adds the marker last. An interrupted job therefore
    leaves all earlier commits readable, and a restart needs no renames or deletes, which also makes
    this safe on object stores. Only one job may write to a log at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.commits = self._finished_from(0)

    @property
    def last(self) -> Commit | None:
        """The latest completed commit, or ``None`` if the log is empty."""
        return self.commits[-1] if self.commits else None

    @contextmanager
    def commit(self, label: object) -> Iterator[Commit]:
        """Yield a pending commit to write to, and mark it complete if the block succeeds."""
        number = self.last.number + 1 if self.last else 0
        path = f"{self.root}/{number:08d}_{label}_{uuid.uuid4().hex[:12]}"
        pending_commit = Commit(number, str(label), path)
        yield pending_commit
        if any(other != pending_commit for other in self._finished_from(number)):
            raise RuntimeError(
                f"Another job has written to {self.root} in the meantime"
            )
        filesystem.mark_complete(self.spark, path)
        self.commits.append(pending_commit)

    def write_once(self, label: str, write_fn: Callable[[str], object]) -> str:
        """Write a new commit unless the latest has this label. Return the latest commit's path."""
        if self.last is None or self.last.label != label:
            with self.commit(label) as pending_commit:
                write_fn(pending_commit.path)
        return self.last.path

    def read_all(self, table_name: str, schema: str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self.read(self.commits, table_name, schema)

    def read_last(self, table_name: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a table that each commit writes in full."""
        return self.read(self.commits[-1:], table_name, schema)

    def read(self, commits: list[Commit], table_name: str, schema: str) -> DataFrame:
        """Read a table from the given commits, or return an empty DataFrame if there are none."""
        return self.spark.read.schema(schema).parquet(
            *(f"{c.path}/{table_name}" for c in commits)
        )

    def _finished_from(self, first_number: int) -> list[Commit]:
        matches = map(
            _FOLDER_NAME.fullmatch, filesystem.list_child_names(self.spark, self.root)
        )
        attempts = (
            Commit(int(match["number"]), match["label"], f"{self.root}/{match[0]}")
            for match in matches
            if match and int(match["number"]) >= first_number
        )
        return [c for c in attempts if filesystem.is_complete(self.spark, c.path)]
