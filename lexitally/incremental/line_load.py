"""Incremental loading of delivered lines into clean and quarantine tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lexitally.functions.literals import isin_literals
from lexitally.operators.deliveries import LINE_KEY, arrival_order, classify_deliveries
from lexitally.operators.joins import broadcast_if_small
from lexitally.sources.tables import get_schema_ddl
from lexitally.storage.commits import CommitLog
from lexitally.storage.scratch import store

_PARTITION_COLUMNS = ("destination", "day")
_OUTCOME_SCHEMA = "input_file bigint, reason string, destination string, day date"
_INCREMENT_PREFIX = "added-"


def load_lines(lines: DataFrame, input_version: str, root: str) -> DataFrame:
    """Write every row to ``destination=clean`` or ``destination=quarantine``, by arrival day.

    Both tables come from one pass and appear together in one commit under ``root``. If files were
    only added since the last load, the commit holds just their rows and no other text is read.
    Everything is loaded anew if stored outcomes no longer hold: a loaded file has changed or gone,
    or an added row arrived before the one that was accepted in its place.

    Args:
        lines: Delivered lines with a unique ``row_id``, whose ``file`` changes with their file.
        input_version: Names the state of the input. If the last load had the same, it stands.

    Returns:
        The rows of both tables, as :func:`read_loaded` gives them.
    """
    log = CommitLog(lines.sparkSession, root)
    if log.last and log.last.label.removeprefix(_INCREMENT_PREFIX) == input_version:
        return read_loaded(log)
    lines = lines.withColumn("input_file", col("row_id.file"))
    label = _INCREMENT_PREFIX + input_version
    classified = _classify_new_rows(lines, read_loaded(log)) if log.last else None
    if classified is None:
        classified = classify_deliveries(lines)
        label = input_version
    destination = when(col("reason").isNull(), "clean").otherwise("quarantine")
    routed = classified.withColumn("destination", destination).hint(
        "rebalance", *_PARTITION_COLUMNS
    )
    log.write_once(label, routed.write.partitionBy(*_PARTITION_COLUMNS).parquet)
    return read_loaded(log)


def read_loaded(log: CommitLog) -> DataFrame:
    """Read the last full load and its increments, with ``reason``, ``destination`` and ``day``."""
    last_full_load = max(
        commit.number
        for commit in log.commits
        if not commit.label.startswith(_INCREMENT_PREFIX)
    )
    reader = log.spark.read.schema(
        f"{get_schema_ddl('corpus_lines')}, {_OUTCOME_SCHEMA}"
    )
    loads = (
        reader.parquet(commit.path)
        for commit in log.commits
        if commit.number >= last_full_load
    )
    return reduce(DataFrame.unionByName, loads)


def _classify_new_rows(lines: DataFrame, loaded: DataFrame) -> DataFrame | None:
    """Classify rows from new files, or return None if loaded rows would need reclassifying."""
    current_ids = _input_file_ids(lines)
    loaded_ids = _input_file_ids(loaded)
    if not loaded_ids <= current_ids:
        return None
    new_rows = store(
        classify_deliveries(
            lines.filter(isin_literals("input_file", [*current_ids - loaded_ids]))
        )
    )
    is_accepted = col("reason").isNull()
    new_keys = new_rows.filter(is_accepted).select(
        *LINE_KEY, arrival_order().alias("claim")
    )
    clean_rows = loaded.filter(col("destination") == "clean")
    existing_keys = clean_rows.select(*LINE_KEY, arrival_order().alias("holder"))
    conflicts = store(existing_keys.join(broadcast_if_small(new_keys), LINE_KEY))
    if not conflicts.filter(col("claim") < col("holder")).isEmpty():
        return None
    duplicates = conflicts.select(*LINE_KEY, lit("repeat").alias("reason"))
    reclassified = (
        new_rows.filter(is_accepted).drop("reason").join(duplicates, LINE_KEY, "left")
    )
    return new_rows.filter(~is_accepted).unionByName(reclassified)


def _input_file_ids(df: DataFrame) -> set[int]:
    """Collect the distinct file ids, which use less driver memory than Spark's own file listing."""
    return {row.input_file for row in df.select("input_file").distinct().collect()}
