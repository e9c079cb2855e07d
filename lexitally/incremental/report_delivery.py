"""Publish both reports from a single word count, skipping completed steps on restart."""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from lexitally.operators import reports
from lexitally.operators.counting import COUNTS_SCHEMA, count_hits
from lexitally.sources.report_files import write_report
from lexitally.storage.commits import CommitLog
from lexitally.vocabulary import Vocabulary

REPORTS = {"vectors": reports.bag_of_words, "distribution": reports.word_distribution}


def publish_reports(
    lines: DataFrame,
    input_fingerprint: str,
    vocabulary: Vocabulary,
    root: str,
    report_names: Iterable[str] = tuple(REPORTS),
) -> dict[str, str]:
    """Write the counts and the named reports under ``root`` and return each report's directory.

    Steps committed by an earlier call with the same root are reused, and incomplete steps are rerun
    in a new directory.

    Args:
        input_fingerprint: A fingerprint of the input that the lines were read from.

    Raises:
        FileExistsError: If the root contains counts for a different input or vocabulary.
    """
    spark = lines.sparkSession
    log = CommitLog(spark, f"{root}/counts")
    label = hashlib.sha256(
        f"{input_fingerprint} {vocabulary.fingerprint}".encode()
    ).hexdigest()[:16]
    if log.last and log.last.label != label:
        raise FileExistsError(
            f"{root} holds the reports of another input or vocabulary"
        )
    counts_path = log.write_once(label, count_hits(lines, vocabulary).write.parquet)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)

    def publish_report(name: str) -> str:
        write = partial(write_report, REPORTS[name](counts))
        return CommitLog(spark, f"{root}/{name}").write_once(name, write)

    return {name: publish_report(name) for name in report_names}
