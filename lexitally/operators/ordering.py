"""Distributed ranking and running sums for data too large for one task.

A window function processes each window partition in a single task. These operators split the data
into ordered ranges, process each independently and exchange only the per-range totals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    struct,
)

from lexitally.functions.literals import array_literal
from lexitally.storage.scratch import checkpoint

SortKeys = Sequence[Column | str]

PARTITION_ID_COLUMN = "_slice"
ROW_POSITION_COLUMN = "_place"

# monotonically_increasing_id() stores the row's position within its partition in the low 33 bits.
_ROW_POSITION_MASK = (1 << 33) - 1


class SortedRows:
    """A globally sorted table, checkpointed so that row positions are stable across retries.

    ``rows`` holds the sorted table with two extra columns: ``PARTITION_ID_COLUMN``, the partition
    ID, and ``ROW_POSITION_COLUMN``, the 0-based position within it. Spark samples the input to
    choose range boundaries, so an input whose last stage is expensive should be checkpointed first.
    """

    def __init__(
        self, df: DataFrame, order: SortKeys, num_partitions: int | None = None
    ):
        partitioned = df.repartitionByRange(
            *([num_partitions] if num_partitions else []), *order
        )
        position_cols = {
            PARTITION_ID_COLUMN: spark_partition_id(),
            ROW_POSITION_COLUMN: monotonically_increasing_id().bitwiseAND(
                _ROW_POSITION_MASK
            ),
        }
        self._columns = df.columns
        self.rows = checkpoint(
            partitioned.sortWithinPartitions(*order).withColumns(position_cols)
        )

    def row_number(self) -> Column:
        """Return the 1-based global row number, without shuffling the rows again."""
        return self._sum_of_earlier_slices(lit(1)) + col(ROW_POSITION_COLUMN) + 1

    def running_sum(self, value: Column | str) -> Column:
        """Return the global running sum of an integer column, including the current row."""
        window = Window.partitionBy(PARTITION_ID_COLUMN).orderBy(ROW_POSITION_COLUMN)
        return self._sum_of_earlier_slices(value) + F.sum(value).over(window)

    def numbered(self, output_col: str, within: Sequence[str] = ()) -> DataFrame:
        """Add row numbers, restarting for each value of ``within``, a prefix of the sort keys."""
        if not within:
            return self.rows.select(self.row_number().alias(output_col), *self._columns)
        rows = self.rows.withColumn("_group", struct(*within))
        segments = rows.groupBy("_group", PARTITION_ID_COLUMN).agg(
            count("*").alias("_size"), F.min(ROW_POSITION_COLUMN).alias("_first")
        )
        offset = (
            _exclusive_prefix_sum("_size", ["_group"], [PARTITION_ID_COLUMN])
            - col("_first")
            + 1
        )
        offsets = segments.select("_group", PARTITION_ID_COLUMN, offset.alias("_shift"))
        row_number = col(ROW_POSITION_COLUMN) + col("_shift")
        return rows.join(offsets, ["_group", PARTITION_ID_COLUMN]).select(
            row_number.alias(output_col), *self._columns
        )

    def _sum_of_earlier_slices(self, value: Column | str) -> Column:
        totals = dict(
            self.rows.groupBy(PARTITION_ID_COLUMN).agg(F.sum(value)).collect()
        )
        offsets = accumulate(
            (totals.get(n) or 0 for n in range(max(totals, default=0))), initial=0
        )
        return array_literal(offsets, "bigint")[col(PARTITION_ID_COLUMN)]


def add_row_numbers(
    df: DataFrame, order: SortKeys, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in the given order, globally or within groups of any size."""
    return SortedRows(df, [*within, *order]).numbered(output_col, within)


def running_sum_in_blocks(
    df: DataFrame,
    value: Column,
    output_col: str,
    *,
    within: Sequence[str],
    blocks: Sequence[str],
    order: SortKeys,
) -> DataFrame:
    """Add a running sum to groups that are already divided into ordered blocks of modest size.

    Rows in a group are ordered by ``blocks``, then ``order``. Group and block keys must not be
    null. File splits and the partitions of :class:`SortedRows` are both suitable blocks.
    """
    block_key = [*within, *blocks]
    block_offsets = (
        df.groupBy(block_key)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *block_key, _exclusive_prefix_sum("_sum", within, blocks).alias("_carried")
        )
    )
    window = (
        Window.partitionBy(block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = df.withColumn(output_col, F.sum(value).over(window))
    # The window already partitioned and sorted by block, so a sort-merge join needs no reshuffle.
    joined = local_sums.join(block_offsets.hint("merge"), block_key)
    return joined.select(
        *df.columns, (col(output_col) + col("_carried")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortKeys, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def rounded_desc(score_col: str, decimals: int) -> Column:
    """Return a descending sort key for a computed score, rounded to ignore floating-point noise."""
    return rint(col(score_col) * 10**decimals).desc()


def _exclusive_prefix_sum(
    value: str, group_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
