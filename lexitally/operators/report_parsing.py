"""Parse word-distribution reports back into counts when the source text is unavailable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exists,
    first,
    inline,
    left,
    length,
    lit,
    size,
    when,
)

from lexitally.functions.terms import (
    sort_terms_by_count,
    parse_terms,
    trailing_terms_text,
)
from lexitally.functions.text import TOKEN_PATTERN
from lexitally.operators import counting
from lexitally.operators.reports import TOTAL_NAME


def is_report_safe_name(name: Column) -> Column:
    """Check whether a name can be parsed back from a report line, which has no quoting."""
    return ~name.rlike(rf"[\r\n]| {TOKEN_PATTERN},[0-9]+\z")


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse numbered report lines into ``doc`` and ``terms``.

    ``closing`` marks the total line. It can only be true for a report's last line, so a document
    named Total is still parsed as a document. ``problem`` holds the error code for a malformed line
    and is null otherwise.
    """
    last_lines = lines.groupBy("report").agg(
        F.max("line_no").alias("line_no"), lit(True).alias("last")
    )
    parsed = (
        lines.join(last_lines, ["report", "line_no"], "left")
        .withColumn("pairs", trailing_terms_text(col("line")))
        .withColumn("doc", left("line", length("line") - length("pairs")))
        .withColumn("terms", parse_terms(col("pairs")))
        .withColumn("closing", col("last").isNotNull() & (col("doc") == TOTAL_NAME))
    )
    error_code = (
        when((col("pairs") == "") & ~col("closing"), "no_counts")
        .when(
            exists("terms.cnt", lambda count: count.isNull() | (count == 0)),
            "bad_count",
        )
        .when(size(array_distinct("terms.word")) < size("terms"), "repeated_word")
    )
    return parsed.withColumn("problem", error_code).drop("last", "pairs")


def find_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their location and error code."""
    return parsed.filter(col("problem").isNotNull()).select(
        "report", "line_no", "line", "problem"
    )


def validate_total_lines(parsed: DataFrame) -> DataFrame:
    """Return each report's ``status``: ``ok``, ``no_closing_line`` or ``maxima_differ``.

    The total line acts as a checksum: a truncated or edited report rarely matches it.
    """
    reported_maxima = first(
        when(col("closing"), sort_terms_by_count(col("terms"))), ignorenulls=True
    )
    total_lines = parsed.groupBy("report").agg(reported_maxima.alias("stated"))
    actual_maxima = counting.max_term_counts(_extract_counts(parsed), ["report"])
    joined = total_lines.join(
        counting.rank_document_terms(actual_maxima, ["report"]), "report", "left"
    )
    status = (
        when(col("stated").isNull(), "no_closing_line")
        .when(col("stated") == coalesce("terms", array()), "ok")
        .otherwise("maxima_differ")
    )
    return joined.select("report", status.alias("status"))


def merge_reports(parsed: DataFrame) -> DataFrame:
    """Sum counts per document and word across reports, with the number of ``reports`` for each."""
    by_term = _extract_counts(parsed).groupBy("doc", "word")
    return by_term.agg(F.sum("cnt").alias("cnt"), F.count("*").alias("reports"))


def _extract_counts(parsed: DataFrame) -> DataFrame:
    documents = parsed.filter(col("problem").isNull() & ~col("closing"))
    return documents.select("report", "doc", inline("terms"))
