"""Merge reports from separate runs into a single counts table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexitally.operators import report_parsing
from lexitally.sources.report_files import read_latest_reports
from lexitally.storage import filesystem
from lexitally.storage.scratch import checkpoint, store

logger = logging.getLogger(__name__)


def merge_report_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Merge all word-distribution reports under a path, one to a folder, and return the counts.

    Unfinished and outdated versions of a report are not read. Three tables are written under
    ``root``: ``malformed_lines``, which are left out; ``report_checks``, which says whether each
    closing line matches its report; and ``counts``, of the reports in which it does.
    """
    filesystem.fail_if_exists(spark, root)
    parsed = checkpoint(
        report_parsing.parse_reports(checkpoint(read_latest_reports(spark, path)))
    )
    report_parsing.find_malformed_lines(parsed).write.parquet(f"{root}/malformed_lines")
    checks = store(report_parsing.validate_total_lines(parsed), f"{root}/report_checks")
    failed = checks.filter(col("status") != "ok")
    if n_failed := failed.count():
        message = "%d reports do not match their closing line and are left out: %s/report_checks"
        logger.warning(message, n_failed, root)
        parsed = parsed.join(failed, "report", "left_anti")
    return store(report_parsing.merge_reports(parsed), f"{root}/counts")
