"""Split a DataFrame into ordered batches, for jobs that process a backlog incrementally."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx


def iter_ordered_batches(
    df: DataFrame, sort_key: Column, n_batches: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch's upper bound and rows, in ascending order.

    Batches are roughly equal in size, and each row appears in exactly one. Rows with the same sort
    key share a batch, so there may be fewer batches than requested, but two distinct keys always
    produce at least two batches.

    Args:
        sort_key: Non-null integer column.
        n_batches: Target number of batches, at least 2.
    """
    fractions = [i / n_batches for i in range(1, n_batches)]
    min_key, quantiles, max_key = df.agg(
        F.min(sort_key), percentile_approx(sort_key, fractions), F.max(sort_key)
    ).first()
    if max_key is None:
        return
    bounds = {max(min_key, min(quantile, max_key - 1)) for quantile in quantiles} | {
        max_key
    }
    remaining = df
    for bound in sorted(bounds):
        yield bound, remaining.filter(sort_key <= bound)
        remaining = df.filter(sort_key > bound)
