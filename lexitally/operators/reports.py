"""Build the bag-of-words and word-distribution text reports.

*Bag of words* lists each document's non-zero counts in alphabetical word order::

    f10.txt 1, 2, 3

*Word distribution* lists each document's words by descending count. Its total line holds each
word's maximum count in any single document; despite its name, it is not a sum::

    f10.txt the,3 of,2 and,1
    f2.txt of,4 the,1
    Total of,4 the,3 and,1

Documents with no vocabulary words are omitted from both reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from lexitally.functions.terms import format_distribution_line, format_vector_line
from lexitally.operators import counting
from lexitally.operators.ordering import add_row_numbers
from lexitally.storage.scratch import checkpoint
from lexitally.vocabulary import Vocabulary

DOCUMENT_SECTION = 0
TOTAL_SECTION = 1
TOTAL_NAME = "Total"
REPORT_ORDER = ("section", "doc")


def format_vectors(vectors: DataFrame) -> DataFrame:
    """Format the output of :func:`counting.build_count_vectors` as report lines."""
    line = format_vector_line(col("doc"), col("counts"))
    return vectors.select(
        lit(DOCUMENT_SECTION).alias("section"), "doc", line.alias("line")
    )


def format_distributions(ranked: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Format the output of :func:`counting.rank_document_terms` as report lines."""
    line = format_distribution_line(col("doc"), col("terms"))
    return ranked.select(
        *keep_cols, lit(DOCUMENT_SECTION).alias("section"), "doc", line.alias("line")
    )


def format_total(ranked: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Format the output of :func:`counting.rank_corpus_terms` as the total line."""
    return ranked.select(
        *keep_cols,
        lit(TOTAL_SECTION).alias("section"),
        lit(None).cast("string").alias("doc"),
        format_distribution_line(lit(TOTAL_NAME), col("terms")).alias("line"),
    )


def build_total_line(counts: DataFrame) -> DataFrame:
    """Build the total line from a table of counts."""
    return format_total(counting.rank_corpus_terms(counting.max_term_counts(counts)))


def append_total(report: DataFrame, total: DataFrame) -> DataFrame:
    """Append the total line. Its section sorts it last, even after a document named Total."""
    return total.unionByName(report)


def order_documents(report: DataFrame) -> DataFrame:
    """Add ``line_no``, sorting by name in UTF-8 byte order, so ``f10.txt`` precedes ``f2.txt``."""
    return add_row_numbers(checkpoint(report), REPORT_ORDER, "line_no")


def bag_of_words(counts: DataFrame) -> DataFrame:
    """The lines of the bag-of-words report, in no particular order."""
    return format_vectors(counting.build_count_vectors(counts))


def word_distribution(counts: DataFrame) -> DataFrame:
    """The lines of the word-distribution report. Both sections share one shuffle of the counts."""
    documents = format_distributions(counting.rank_document_terms(counts))
    return append_total(documents, build_total_line(counts))


def build_distribution_reports(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """A separate word-distribution report for each group.

    Args:
        counts: Counts per group, document and word.
        groups: One column with every group once; those without hits get a bare closing line.
    """
    (group_col,) = groups.columns
    documents = counting.rank_document_terms(counts, [group_col, "doc"])
    maxima = counting.rank_document_terms(
        counting.max_term_counts(counts, [group_col]), [group_col]
    )
    renamed_maxima = maxima.withColumnRenamed(group_col, "_found")
    all_groups = groups.join(
        renamed_maxima, col(group_col).eqNullSafe(col("_found")), "left"
    )
    totals = format_total(all_groups, [group_col])
    return append_total(format_distributions(documents, [group_col]), totals)


def build_distribution_reports_by(
    lines: DataFrame, group_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """A word-distribution report for each value of a column, from that value's lines alone."""
    counts = counting.count_hits(lines, vocabulary, [group_col, "doc"])
    return build_distribution_reports(counts, lines.select(group_col).distinct())


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the lines that differ between two reports, with null where a line is missing."""

    def select_keyed_lines(report: DataFrame, line_col: str) -> DataFrame:
        return report.select(
            struct(*REPORT_ORDER).alias("key"), col("line").alias(line_col)
        )

    joined = select_keyed_lines(old, "old_line").join(
        select_keyed_lines(new, "new_line"), "key", "full"
    )
    changed = joined.filter(~col("old_line").eqNullSafe(col("new_line")))
    return changed.select("key.*", "old_line", "new_line")
