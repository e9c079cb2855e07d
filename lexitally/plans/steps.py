"""Report pipeline steps as standalone jobs, for inspection or downstream use."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import counting, reports
from lexitally.sources import report_files
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import new_scratch_path, store

_LINE_LOCATION_COLUMNS = ["doc", "file_id", "byte_offset"]


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase every line and replace each non-token character with a space.

    Returns one row per line. Whitespace is not trimmed or collapsed.
    """
    lines = Tables(spark, tables_dir).lines
    return counting.normalize_text(lines.select(*_LINE_LOCATION_COLUMNS, "text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines into tokens with positions and flag vocabulary hits.

    Returns one row per token, with its line's ``doc``, ``file_id`` and ``byte_offset``, its 1-based
    ``pos`` in the line, ``word`` and ``is_hit``.
    """
    tables = Tables(spark, tables_dir)
    return tables.vocabulary.mark(
        counting.tokenize_with_positions(tables.lines, _LINE_LOCATION_COLUMNS)
    )


def filter_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every occurrence of a vocabulary word with its document."""
    tables = Tables(spark, tables_dir)
    return tables.vocabulary.keep(counting.tokenize(tables.lines))


def term_counts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write counts per document and vocabulary word, ranked within each document.

    This is the base table for most downstream work, with ``doc``, ``word``, ``cnt`` and ``rank``.
    Zero counts are omitted.
    """
    return store(counting.rank_terms(_counts(spark, tables_dir)), output)


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's non-zero counts as an array in alphabetical word order."""
    return counting.build_count_vectors(_counts(spark, tables_dir))


def term_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a word-to-count map for each document.

    Returns one row per document that has a vocabulary hit, with ``doc``, the ``terms`` map, its
    size ``n_terms`` and its total count ``hits``.
    """
    return counting.build_term_maps(_counts(spark, tables_dir))


def max_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vocabulary word's maximum per-document count."""
    return counting.max_term_counts(_counts(spark, tables_dir))


def rank_document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's words and counts as an array, sorted by descending count."""
    return counting.rank_document_terms(_counts(spark, tables_dir))


def rank_corpus_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all words and their maximum counts as one array, sorted by descending count."""
    return counting.rank_corpus_terms(max_term_counts(spark, tables_dir))


def format_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each document's count vector as a report line."""
    return reports.format_vectors(count_vectors(spark, tables_dir))


def format_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each document's ranked words as a report line."""
    return reports.format_distributions(rank_document_terms(spark, tables_dir))


def format_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the ranked maximum counts as the report's "Total" line."""
    return reports.format_total(rank_corpus_terms(spark, tables_dir))


def append_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution lines and the "Total" line as two sections of one table."""
    return reports.word_distribution(_counts(spark, tables_dir))


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the count-vector lines in document name order, without writing a report."""
    return reports.order_documents(format_vectors(spark, tables_dir))


def write_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word-distribution report as sorted part files and return its numbered lines."""
    path = output or new_scratch_path(spark)
    written = report_files.write_report(append_total(spark, tables_dir), path)
    return written.numbered("line_no")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return counting.count_hits(tables.lines, tables.vocabulary)
