"""Jobs that ingest and validate raw input before counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexitally.incremental.line_load import load_lines
from lexitally.incremental.reassembly import reassemble
from lexitally.operators import deliveries
from lexitally.operators.file_audit import audit_files
from lexitally.operators.joins import broadcast_if_small
from lexitally.sources import text_files
from lexitally.sources.file_archive import unpack_files
from lexitally.sources.tables import Tables
from lexitally.storage.scratch import new_scratch_path, store


def scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read folders of plain and gzip files as text lines without metadata."""
    return text_files.scan_text(spark, unpack_files(Tables(spark, tables_dir).files))


def read_corpus(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small raw files into one table of lines, tagged with their document name.

    Downstream jobs then open a few large files instead of millions of small ones. Returns one row
    per line, with ``path``, ``doc`` and ``text``. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    corpus_dir = unpack_files(Tables(spark, tables_dir).files)
    return store(text_files.read_corpus(spark, corpus_dir), output)


def input_file_audit(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Flag raw files that are corrupt, skipped, empty, badly encoded or have no vocabulary hits.

    Run this first, since a corrupt file would fail a report job. Returns one row per ``path``, with
    ``status``, ``stored_bytes``, ``valid_utf8``, ``lines`` and ``hits``. Writes this ``audit`` and
    the ``damaged_files`` under ``output``.
    """
    tables = Tables(spark, tables_dir)
    root = output or new_scratch_path(spark)
    audit = store(audit_files(tables.files, tables.vocabulary), f"{root}/audit")
    corrupt_paths = broadcast_if_small(
        audit.filter(col("status") == "damaged").select("path")
    )
    tables.read("text_files").join(corrupt_paths, "path").write.parquet(
        f"{root}/damaged_files"
    )
    return audit


def validated_line_load(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load deduplicated lines, quarantine rejected rows and report daily load metrics.

    Returns one row per arrival ``day``. ``received`` splits into ``loaded``, ``no_text`` and
    ``repeats``; ``late`` and ``undated`` count loaded rows only. The load is incremental: a rerun
    loads only newly added files, and writes nothing if the input is unchanged.
    """
    tables = Tables(spark, tables_dir)
    root = output or new_scratch_path(spark)
    lines = tables.read_with_row_ids("corpus_lines")
    return deliveries.summarize_daily_deliveries(
        load_lines(lines, tables.fingerprint("corpus_lines"), root)
    )


def reassemble_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Reassemble files from their delivered lines and report missing bytes.

    Keeps the longest text at each offset. Returns one row per ``file_id``, with ``lines``, ``lost``
    (offsets with only null text), ``missing_bytes``, ``misplaced`` (overlapping lines) and a
    ``status`` of ``conflict``, ``incomplete`` or ``whole``. Complete files also have a ``size`` and
    a CRC-32 ``checksum``. Writes their contents, a redelivery list and the lines of all other files
    under ``output``. A rerun on unchanged input writes nothing.
    """
    tables = Tables(spark, tables_dir)
    root = output or new_scratch_path(spark)
    return reassemble(tables.lines, tables.fingerprint("corpus_lines"), root)


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that are silently merged from multiple files with the same name.

    Returns one row per affected ``doc``, with ``files``, ``folders`` and ``hits``. ``top_file_id``
    and ``top_file_hits`` describe the file with the most hits.
    """
    tables = Tables(spark, tables_dir)
    return deliveries.find_name_collisions(tables.lines, tables.vocabulary)


def unreported_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find delivered or catalogued documents that are missing from the report.

    Returns one row per missing ``doc``, with the ``reason`` (``no_lines``, ``no_text``,
    ``no_tokens`` or ``no_hits``), ``lines`` and ``tokens``.
    """
    tables = Tables(spark, tables_dir)
    return deliveries.find_unreported_documents(
        tables.lines, tables.catalog, tables.vocabulary
    )
