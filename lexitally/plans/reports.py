"""Jobs that write text reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lexitally.incremental.report_delivery import publish_reports
from lexitally.incremental.report_merge import merge_report_files
from lexitally.operators import report_parsing, reports, word_lists
from lexitally.operators.counting import count_hits, count_words
from lexitally.operators.word_statistics import get_most_frequent_words
from lexitally.sources.file_archive import unpack_files
from lexitally.sources.report_files import read_reports, write_report, write_reports
from lexitally.sources.tables import Tables, as_lines
from lexitally.sources.text_files import read_corpus
from lexitally.storage.scratch import new_scratch_path, store
from lexitally.vocabulary import Vocabulary


def bag_of_words_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the count-vector report for raw files as a single file and read it back.

    Unpacks the ``text_files`` table into folders first. Returns one row per report line, with
    ``line_no`` and ``line``. For files already on disk, use the ``bag-of-words`` command.
    """
    return _write_and_read_single_file(
        reports.bag_of_words(_count_raw_files(spark, tables_dir)), output
    )


def word_distribution_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word-distribution report of folders of raw files as one file, and read it back.

    The rows of ``text_files`` are unpacked into folders first. One row per written line:
    ``line_no`` and ``line``. For files that are already on disk, use the ``word-distribution``
    command.
    """
    return _write_and_read_single_file(
        reports.word_distribution(_count_raw_files(spark, tables_dir)), output
    )


def bag_of_words(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the count-vector report for the lines table as sorted part files.

    Returns one row per document with a vocabulary hit, with ``line_no``, ``doc`` and ``line``.
    """
    tables = Tables(spark, tables_dir)
    report = reports.bag_of_words(count_hits(tables.lines, tables.vocabulary))
    return _write_and_read_part_files(report, output)


def word_distribution(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word-distribution report of a table of lines as ordered part files.

    One row per line: ``line_no``, ``doc`` and ``line``. The closing line comes last and has no
    ``doc``.
    """
    tables = Tables(spark, tables_dir)
    report = reports.word_distribution(count_hits(tables.lines, tables.vocabulary))
    return _write_and_read_part_files(report, output)


def resumable_reports(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in whole documents once and publish both reports, the second in a resumed run.

    Writes ``counts``, ``vectors`` and ``distribution`` under ``output``. A rerun skips completed
    steps and rejects changed input. Returns one row per report line, with ``report``, ``line_no``
    and ``line``.
    """
    tables = Tables(spark, tables_dir)
    root = output or new_scratch_path(spark)
    documents = as_lines(tables.documents, "doc_id", "text")
    fingerprint = tables.fingerprint("documents")
    publish_reports(documents, fingerprint, tables.vocabulary, root, ["vectors"])
    report_dfs = (
        read_reports(spark, folder).withColumn("report", lit(name))
        for name, folder in publish_reports(
            documents, fingerprint, tables.vocabulary, root
        ).items()
    )
    return reduce(DataFrame.union, report_dfs)


def folder_reports(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write a separate word-distribution report for every input folder, or redo that of one.

    A document that spans folders is counted separately in each. One row per ``folder`` and
    ``line_no``, with the ``line``.
    """
    tables = Tables(spark, tables_dir)
    input_lines = (
        tables.lines if folder is None else tables.lines.filter(col("folder") == folder)
    )
    report_lines = reports.build_distribution_reports_by(
        input_lines, "folder", tables.vocabulary
    )
    written = write_reports(report_lines, "folder", output or new_scratch_path(spark))
    return written.numbered("line_no", within=["folder"]).select(
        "folder", "line_no", "line"
    )


def word_list_reports(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a word-distribution report for each user's word list, and set bad entries aside.

    ``output`` gets ``reports`` and ``unusable_entries``. One row per ``list_name`` and ``line_no``,
    with the ``line``.
    """
    tables = Tables(spark, tables_dir)
    root = output or new_scratch_path(spark)
    entries = tables.read("word_lists")
    word_lists.find_invalid_entries(entries).write.parquet(f"{root}/unusable_entries")
    counts = word_lists.count_hits_per_list(tables.lines, entries)
    report_lines = reports.build_distribution_reports(
        counts, entries.select("list_name").distinct()
    )
    written = write_reports(report_lines, "list_name", f"{root}/reports")
    return written.numbered("line_no", within=["list_name"]).select(
        "list_name", "line_no", "line"
    )


def derived_vocabulary_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the count-vector report using the corpus's 100 most frequent words as the vocabulary.

    Use this when the English vocabulary is a poor fit for the corpus. Writes the ranked
    ``vocabulary`` and the ``report`` under ``output``. The result has the same schema as
    :func:`bag_of_words`.
    """
    lines = Tables(spark, tables_dir).lines
    root = output or new_scratch_path(spark)
    # Scanning the text twice is cheaper than shuffling per-document counts for every word.
    top_words = store(
        get_most_frequent_words(count_words(lines, by=[])), f"{root}/vocabulary"
    )
    report = reports.bag_of_words(
        count_hits(lines, Vocabulary(top_words, order_by="rank"))
    )
    return _write_and_read_part_files(report, f"{root}/report")


def merge_distribution_reports(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write each folder's report, then validate and merge the files into one counts table.

    Excludes documents whose names contain a line break or cannot be parsed unambiguously from the
    counts that follow. Returns one row per ``doc`` and ``word``, with the summed ``cnt`` and the
    number of ``reports`` containing it. For existing reports, use the ``merge-reports`` command.
    """
    tables = Tables(spark, tables_dir)
    root = output or new_scratch_path(spark)
    lines = tables.lines.filter(report_parsing.is_report_safe_name(col("doc")))
    report_lines = reports.build_distribution_reports_by(
        lines, "folder", tables.vocabulary
    )
    write_reports(report_lines, "folder", f"{root}/reports")
    return merge_report_files(spark, f"{root}/reports", f"{root}/merged")


def _count_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return count_hits(read_corpus(spark, unpack_files(tables.files)), tables.vocabulary)


def _write_and_read_part_files(report: DataFrame, output: str | None) -> DataFrame:
    written = write_report(report, output or new_scratch_path(report.sparkSession))
    return written.numbered("line_no").drop("section")


def _write_and_read_single_file(report: DataFrame, output: str | None) -> DataFrame:
    path = output or new_scratch_path(report.sparkSession)
    write_report(report, path, parts=1)
    return read_reports(report.sparkSession, path).drop("report")
