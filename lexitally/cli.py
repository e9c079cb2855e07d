"""Command-line interface. Exits with 0 on success and 1 on any failure."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexitally.functions.text import typed_word
from lexitally.incremental.report_delivery import publish_reports
from lexitally.incremental.report_merge import merge_report_files
from lexitally.operators import reports
from lexitally.operators.counting import count_hits
from lexitally.plans.catalog import JOBS
from lexitally.session import build_session
from lexitally.sources.listing import fingerprint
from lexitally.sources.report_files import write_report
from lexitally.sources.tables import SchemaError, as_lines, repartition_if_needed
from lexitally.sources.text_files import read_corpus, scan_text
from lexitally.storage import filesystem
from lexitally.streaming.reports import StreamingBagOfWords
from lexitally.vocabulary import Vocabulary

logger = logging.getLogger("lexitally")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(name)s: %(message)s")
    try:
        options = _build_parser().parse_args(argv)
    except SystemExit as exit_request:
        return 1 if exit_request.code else 0
    try:
        options.handler(options)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        SchemaError,
    ) as error:
        logger.error("%s", error)
        return 1
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument("input", help="a file, folder or glob")
    path_args.add_argument("output", help="the folder to write")

    vocab_args = argparse.ArgumentParser(add_help=False)
    vocab_args.add_argument(
        "--words", metavar="FILE", help="count these words, one per line"
    )

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--table",
        nargs=2,
        metavar=("NAME_COLUMN", "TEXT_COLUMN"),
        help="read the input as a Parquet table with these columns instead of as text files",
    )

    layout_args = argparse.ArgumentParser(add_help=False)
    layout_args.add_argument(
        "--parts",
        type=int,
        help="how many ordered files to write (default: one for text files, several for a table)",
    )

    parser = argparse.ArgumentParser(
        prog="lexitally", description="Word-frequency jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, *parents, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(**defaults)
        return subparser

    for name, summary, report in (
        ("bag-of-words", "write each document's word counts", reports.bag_of_words),
        (
            "word-distribution",
            "write each document's ranked words",
            reports.word_distribution,
        ),
    ):
        add_command(
            name,
            summary,
            path_args,
            table_args,
            vocab_args,
            layout_args,
            handler=_write_report,
            report=report,
        )

    summary = "write both reports from one count; run again to resume"
    add_command(
        "both-reports",
        summary,
        path_args,
        table_args,
        vocab_args,
        handler=_write_both_reports,
    )

    summary = "merge word-distribution reports into a table of counts"
    add_command("merge-reports", summary, path_args, handler=_merge_reports)

    summary = (
        "update the bag-of-words report with the files that are new since the last run"
    )
    watch_parser = add_command("watch", summary, path_args, vocab_args, handler=_watch)
    watch_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )

    run_parser = add_command(
        "run", "run any job on a folder of input tables", handler=_run_job
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'lexitally jobs'"
    )
    run_parser.add_argument("tables", help="the folder that holds the input tables")
    run_parser.add_argument(
        "output", help="the Parquet table to write the job's result to"
    )
    run_parser.add_argument(
        "--files", help="where reports and state are kept (default: OUTPUT.files)"
    )
    run_parser.add_argument(
        "--folder", help="for folder_reports, the one input folder to redo"
    )

    jobs_parser = add_command(
        "jobs", "list the jobs that 'run' takes", handler=_list_jobs
    )
    jobs_parser.add_argument(
        "job", nargs="?", choices=JOBS, metavar="job", help="describe this one"
    )
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(f"lexitally {options.command}")


def _read_input_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.table:
        return repartition_if_needed(
            as_lines(spark.read.parquet(options.input), *options.table)
        )
    return read_corpus(spark, options.input)


def _vocabulary(spark: SparkSession, options: argparse.Namespace) -> Vocabulary:
    if options.words is None:
        return Vocabulary.of(spark)
    custom_words = scan_text(spark, options.words).select(
        typed_word(col("text")).alias("word")
    )
    return Vocabulary(custom_words.dropna().distinct())


def _write_report(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    filesystem.fail_if_exists(spark, options.output)
    counts = count_hits(_read_input_lines(spark, options), _vocabulary(spark, options))
    n_parts = 1 if options.parts is None and not options.table else options.parts
    write_report(options.report(counts), options.output, n_parts)


def _write_both_reports(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    lines = _read_input_lines(spark, options)
    input_fingerprint = f"{fingerprint(spark, options.input)} {options.table}"
    report_dirs = publish_reports(
        lines, input_fingerprint, _vocabulary(spark, options), options.output
    )
    for name, report_dir in report_dirs.items():
        print(f"{name}\t{report_dir}")


def _merge_reports(options: argparse.Namespace) -> None:
    merge_report_files(_create_session(options), options.input, options.output)


def _watch(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    job = StreamingBagOfWords(spark, options.output, _vocabulary(spark, options))
    job.watch(options.input, options.every)
    print(job.report_folder or "No files have arrived yet")


def _run_job(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    job = JOBS[options.job]
    filesystem.fail_if_exists(spark, options.output)
    job_kwargs = {} if options.folder is None else {"folder": options.folder}
    if "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = options.files or f"{options.output.rstrip('/')}.files"
    job(spark, options.tables, **job_kwargs).write.parquet(options.output)


def _list_jobs(options: argparse.Namespace) -> None:
    if options.job:
        print(inspect.getdoc(JOBS[options.job]))
        return
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
