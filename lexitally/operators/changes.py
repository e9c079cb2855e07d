"""Operators for a document-level change data capture (CDC) feed.

A ``put`` upserts a document's full text and a ``delete`` removes the document. Changes are applied
in ``changed_at``, then ``change_id`` order, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    when,
)

from lexitally.operators.counting import (
    count_hits,
    count_hits_with_oov,
    repartition_and_group,
)
from lexitally.operators.joins import prefilter_by_keys
from lexitally.operators.ordering import add_row_numbers, top_n_per_group
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

VERSION_KEY = ("doc", "changed_at", "change_id")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a document, a timestamp and a known action."""
    return changes.filter(_rejection_reason().isNull())


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes with their rejection ``reason``."""
    return changes.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each document's latest valid change, which fully determines its current state."""
    newest_first = [desc("changed_at"), desc("change_id")]
    return top_n_per_group(
        filter_valid_changes(changes), ["doc"], newest_first, 1
    ).drop("rank")


def build_initial_versions(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's initial ``terms``, with null ``changed_at`` and ``change_id``."""
    return _collect_terms(count_hits(lines, vocabulary), ["doc"]).select(
        "doc",
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        "terms",
    )


def build_changed_versions(changes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the document's ``terms`` after each change (empty after a delete).

    ``changes`` must already be validated and deduplicated.
    """
    contents = changes.withColumn("text", when(col("action") == "put", col("text")))
    return _collect_terms(
        count_hits_with_oov(contents, vocabulary, VERSION_KEY), VERSION_KEY
    )


def apply_changes(
    counts: DataFrame, changes: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Apply a change feed to ``counts``. Only each document's latest text is tokenized."""
    versions = store(build_changed_versions(get_latest_changes(changes), vocabulary))
    unchanged = counts.join(versions, "doc", "left_anti")
    return unchanged.unionByName(versions.select("doc", inline("terms")))


def compute_revision_deltas(
    lines: DataFrame, changes: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return, for each change, the words whose count differs from the previous version.

    The feed may be skewed towards one document, so versions get distributed row numbers and are
    self-joined to their predecessors. ``lag`` would sort a document's whole history in one task.
    """
    revisions = store(
        build_changed_versions(filter_valid_changes(changes).distinct(), vocabulary)
    )
    originals = build_initial_versions(
        prefilter_by_keys(lines, revisions.select("doc")), vocabulary
    )
    versions = add_row_numbers(revisions.unionByName(originals), VERSION_KEY, "version")
    current = versions.filter(col("change_id").isNotNull())
    previous = versions.select(
        "doc", (col("version") + 1).alias("version"), col("terms").alias("old_terms")
    )
    counts_by_word = map_zip_with(
        map_from_entries(coalesce("old_terms", array())),
        map_from_entries("terms"),
        lambda word, old, new: struct(
            word.alias("word"),
            coalesce(old, lit(0)).alias("old_cnt"),
            coalesce(new, lit(0)).alias("new_cnt"),
        ),
    )
    version_pairs = current.join(previous, ["doc", "version"], "left")
    deltas = version_pairs.select(
        "change_id", "doc", inline(map_values(counts_by_word))
    )
    return deltas.filter(col("old_cnt") != col("new_cnt"))


def _rejection_reason() -> Column:
    action = col("action")
    return (
        when(col("doc").isNull(), "no_document")
        .when(col("changed_at").isNull(), "no_time")
        .when(action.isNull() | ~action.isin("put", "delete"), "unknown_action")
    )


def _collect_terms(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    term = when(col("word").isNotNull(), struct("word", "cnt"))
    return repartition_and_group(counts, *key_cols).agg(
        sort_array(collect_list(term)).alias("terms")
    )
