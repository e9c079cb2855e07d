"""Join strategies for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from lexitally.session import parallel_tasks
from lexitally.storage.scratch import store

MAX_BROADCAST_BYTES = 64 << 20
HASHED_BYTES_PER_TASK = 64 << 20
ROW_OVERHEAD_BYTES = 48
ROWS_PER_LANE = 100_000
MAX_LANES = 65_536
MAX_HOT_KEYS = 200_000
NUM_SALT_BUCKETS = 64
MAX_BLOOM_FILTER_SLOTS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a table of primitive columns and return whether it is small enough to broadcast."""
    return _estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter with a broadcast semi-join if ``keys`` is small enough; otherwise keep all rows.

    This is only an optimization, e.g. to avoid tokenizing text that a later join would discard.
    """
    if not fits_broadcast(keys):
        return df
    return df.join(broadcast(keys), keys.columns, "left_semi")


class BloomFilter:
    """A Bloom filter over a materialized table's 64-bit hashes, to prune rows before a shuffle.

    Its size is capped. Beyond the cap, additional hashes increase the false positive rate.
    """

    def __init__(self, table: DataFrame, hash_col: Column):
        self._slots = min(table.count() // 2 + 1, MAX_BLOOM_FILTER_SLOTS)
        by_slot = table.groupBy(self._slot(hash_col).alias("_slot"))
        self._table = store(by_slot.agg(bit_or(self._bits(hash_col)).alias("_bits")))

    def keep(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return all rows whose hash is in the filter, plus any false positives."""
        joined = df.join(broadcast(self._table), self._slot(hash_col) == col("_slot"))
        mask = self._bits(hash_col)
        return joined.filter(col("_bits").bitwiseAND(mask) == mask).drop(
            "_slot", "_bits"
        )

    def _slot(self, hash_col: Column) -> Column:
        return shiftrightunsigned(hash_col, 18) % self._slots

    @staticmethod
    def _bits(hash_col: Column) -> Column:
        positions = (
            shiftright(hash_col, n).bitwiseAND(63).cast("int") for n in (0, 6, 12)
        )
        bit1, bit2, bit3 = (
            call_function("shiftleft", expr("1L"), pos) for pos in positions
        )
        return bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def fixed_salt_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming facts to a materialized lookup table when the hot keys are unknown.

    A small lookup table is broadcast. A larger one is replicated across ``NUM_SALT_BUCKETS`` salt
    buckets, and the facts are salted by the hash of the whole row.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    salted_facts = facts.withColumn(
        "_lane", pmod(F.hash(*facts.columns), lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = lookup.withColumn(
        "_lane", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_facts.join(salted_lookup, [key, "_lane"], how).drop("_lane")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    *,
    fact_rows: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a lookup table that has few rows per key, salting the hot keys.

    A hot key's facts are assigned to salt buckets by the hash of ``spread_by``, and its lookup row
    is replicated to each bucket. Other keys use one bucket, so the lookup table barely grows. Only
    hashes of the ``MAX_HOT_KEYS`` hottest keys are broadcast; any remaining key holds too small a
    share of the facts to cause skew and is joined unsalted.

    Args:
        lookup: Read twice, so it should be materialized or cheap to compute.
        fact_rows: The lookup column that holds the number of fact rows per key.
        how: ``inner`` or ``left``.
    """
    salted_facts, salted_lookup, join_keys = _salt_hot_keys(
        facts, lookup, key, fact_rows, spread_by
    )
    return salted_facts.join(salted_lookup, join_keys, how).drop("_lane")


def salted_hash_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    fact_rows: str,
    spread_by: str,
    tasks: int = 0,
) -> DataFrame:
    """Like an inner :func:`salted_join`, but use a hash join to avoid buffering or sorting facts.

    A small lookup table is broadcast. A larger one is shuffled and, since a hash table cannot
    spill, split into enough partitions that each holds at most about ``HASHED_BYTES_PER_TASK``.

    Args:
        lookup: A materialized table of primitive columns.
        tasks: If non-zero, the minimum number of partitions for the facts, however small the lookup
            table. This bounds the memory of a downstream step that buffers a whole partition.
    """
    spark = facts.sparkSession
    lookup_bytes = _estimate_size_bytes(lookup)
    if not tasks and lookup_bytes <= MAX_BROADCAST_BYTES:
        return facts.join(broadcast(lookup), key)
    salted_facts, salted_lookup, join_keys = _salt_hot_keys(
        facts, lookup, [key], fact_rows, spread_by
    )
    min_partitions = math.ceil(lookup_bytes / HASHED_BYTES_PER_TASK)
    if tasks or min_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        tasks = max(tasks, min_partitions, parallel_tasks(spark))
        salted_facts = salted_facts.repartition(tasks, *join_keys)
        salted_lookup = salted_lookup.repartition(tasks, *join_keys)
    return salted_facts.join(salted_lookup.hint("shuffle_hash"), join_keys).drop(
        "_lane"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    size = df.agg(
        F.sum(octet_length(row_text).cast("bigint") + ROW_OVERHEAD_BYTES)
    ).first()[0]
    return size or 0


def _salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    fact_rows: str,
    spread_by: Column | str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of the join and the join keys, adding a salt column if any key is hot."""
    key_hash = xxhash64(*key)
    hot_keys = (
        lookup.filter(col(fact_rows) > ROWS_PER_LANE)
        .groupBy(key_hash.alias("_hash"))
        .agg(
            least(ceil(F.max(fact_rows) / ROWS_PER_LANE), lit(MAX_LANES)).alias(
                "_lanes"
            )
        )
        .orderBy(desc("_lanes"), "_hash")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return facts, lookup, list(key)

    hot_keys_df = broadcast(facts.sparkSession.createDataFrame(hot_keys))
    num_buckets = coalesce("_lanes", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_hash", key_hash).join(
            hot_keys_df, "_hash", "left"
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_lane"))

    salted_facts = add_salt(facts, pmod(xxhash64(spread_by), num_buckets))
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_facts, salted_lookup, [*key, "_lane"]
