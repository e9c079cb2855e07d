"""Word counts updated incrementally from a change feed, without recounting unchanged documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, struct

from lexitally.functions.terms import TERMS_TYPE
from lexitally.operators import changes as feed
from lexitally.operators.batches import iter_ordered_batches
from lexitally.storage.commits import Commit, CommitLog
from lexitally.storage.layered import UpsertTable
from lexitally.storage.scratch import checkpoint
from lexitally.vocabulary import Vocabulary

_VERSIONS_SCHEMA = (
    f"doc string, changed_at timestamp, change_id bigint, terms {TERMS_TYPE}"
)
_INITIAL = "initial"


class DocumentCounts:
    """Current word counts for each document, with the change that produced them.

    A deleted document keeps a tombstone row without terms, so an older put cannot restore it.
    """

    def __init__(self, log: CommitLog, vocabulary: Vocabulary):
        self.log = log
        self._vocabulary = vocabulary
        self._versions = UpsertTable(log, "documents", _VERSIONS_SCHEMA, ["doc"])

    def counts(self, pending_commit: Commit | None = None) -> DataFrame:
        """Return ``doc``, ``word``, ``cnt`` and the applied ``change_id`` (null if unchanged)."""
        return self._versions.read(pending_commit).select(
            "doc", inline("terms"), "change_id"
        )

    def counts_of(self, documents: DataFrame) -> DataFrame:
        """Look up the committed ``doc``, ``word`` and ``cnt`` rows for the given documents."""
        return self._versions.lookup(documents.select("doc")).select(
            "doc", inline("terms")
        )

    def initialize(self, lines: DataFrame) -> None:
        """Load counts from the initial corpus snapshot, unless a commit already exists."""
        if self.log.last is None:
            with self.log.commit(_INITIAL) as pending_commit:
                self._versions.write(
                    pending_commit, feed.build_initial_versions(lines, self._vocabulary)
                )

    def catch_up(self, changes: DataFrame, n_batches: int) -> None:
        """Merge the changes after the last merged ``change_id``, with one commit per batch."""
        if self.log.last and self.log.last.label != _INITIAL:
            changes = changes.filter(col("change_id") > int(self.log.last.label))
        for last_id, batch in iter_ordered_batches(
            changes, col("change_id"), n_batches
        ):
            with self.log.commit(last_id) as pending_commit:
                self.merge(pending_commit, batch)

    def merge(self, pending_commit: Commit, changes: DataFrame) -> DataFrame:
        """Upsert a batch of changes in a pending commit, writing invalid rows to ``quarantine``.

        A change is applied only if it is newer than the stored version, so replays are idempotent.

        Returns:
            The documents that changed, with their new ``terms``.
        """
        feed.find_invalid_changes(changes).write.parquet(
            f"{pending_commit.path}/quarantine"
        )
        latest_changes = checkpoint(feed.get_latest_changes(changes))
        version_key = struct("changed_at", "change_id")
        existing = self._versions.lookup(latest_changes.select("doc"))
        newer_changes = latest_changes.join(
            existing.select("doc", version_key.alias("stored")), "doc", "left"
        ).filter(col("stored.change_id").isNull() | (version_key > col("stored")))
        return self._versions.write(
            pending_commit, feed.build_changed_versions(newer_changes, self._vocabulary)
        )
