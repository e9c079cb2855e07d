"""Property-based tests for the bag-of-words and word distribution reports."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.operators import counting, reports
from lexitally.vocabulary import COMMON_WORDS
from tests import brute_force
from tests.comparing import collect_sorted_rows

NAME_STRATEGY = st.sampled_from(
    ["Total", "total", "f2", "f10", "", "a b", "\U0001f600", "～"]
)
FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "A", "about", "The", "of", "1", "é", " ", " ", "_", "'", "\n"]
)
TEXT_STRATEGY = st.none() | st.lists(FRAGMENT_STRATEGY, min_size=5, max_size=40).map(
    "".join
)


@settings(max_examples=10, deadline=None)
@given(
    rows=st.lists(st.tuples(NAME_STRATEGY, TEXT_STRATEGY), min_size=5),
    partitions=st.integers(1, 5),
)
def test_reports_match_brute_force_for_any_partitioning(
    spark, vocabulary, rows, partitions
):
    lines_df = spark.createDataFrame(rows, "doc string, text string").repartition(
        partitions
    )
    counts_df = counting.count_hits(lines_df, vocabulary)
    expected_counts = brute_force.count_tokens_by_key(rows, COMMON_WORDS)
    for report, expected in (
        (
            reports.bag_of_words(counts_df),
            brute_force.format_bag_of_words_lines(expected_counts),
        ),
        (
            reports.word_distribution(counts_df),
            brute_force.format_distribution_lines(expected_counts),
        ),
    ):
        numbered_df = reports.order_documents(report)
        assert collect_sorted_rows(numbered_df, "line_no", "line") == list(
            enumerate(expected, 1)
        )
