"""Sample documents so that their token counts match target weights on several margins at once.

Documents with the same source, language and topic form a cell. Iterative proportional fitting
(Deming and Stephan, 1940) scales the cells' sampling rates one margin at a time, until the expected
token counts of every source, language and topic all meet their targets.
"""

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    least,
    lit,
    nvl,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from lexitally.llm.columns import unique_column_name, text_or_empty
from lexitally.llm.frames import numpy_columns, stored
from lexitally.operators.joins import broadcast_if_small

MAX_LOCAL_CELLS = 500_000
TOLERANCE = 1e-6


@dataclass(frozen=True)
class SubsetWeights:
    """Weights that redistribute the listed values' combined share. Other shares are unchanged."""

    weights: Mapping[object, float]


@dataclass(frozen=True)
class ConditionalTemperature:
    """Temperature sampling within each value of an earlier margin.

    Natural shares are raised to ``exponent``. The resulting targets cannot conflict with the
    earlier margin's, even if every topic belongs to one language. Rare values have few tokens to
    sample, so no value is boosted more than ``max_boost`` times as much as another.
    """

    margin: int
    exponent: float
    max_boost: float = 1.6


type Target = Mapping[object, float] | float | SubsetWeights | ConditionalTemperature


class UnreachableTargetWarning(UserWarning):
    """The target weights cannot all be met with sampling rates up to ``max_repeats``."""


def mix(
    documents: DataFrame,
    margins: Sequence[tuple[Column, Target]],
    token_count: Column,
    *,
    budget: float,
    max_repeats: float = 1.0,
    seed: int = 0,
    rate_column: str | None = None,
) -> DataFrame:
    """Sample documents so that their token counts match target weights, keeping all columns.

    A document with a rate of 2.3 appears twice, and a third time with probability 0.3. Sampling
    uses a hash of the seed, id and text, so it is deterministic across retries and duplicate rows
    get the same result. Null is an ordinary margin value. A text with no tokens is sampled at its
    cell's rate. Only per-cell totals are shuffled, unless there are too many cells to broadcast.

    Args:
        margins: The column and target of each margin. A target is a mapping of values to weights,
            where omitted values get zero weight and values with no tokens are ignored; an exponent
            for the natural shares, where 1 preserves them and 0 makes them uniform;
            :class:`SubsetWeights`; or :class:`ConditionalTemperature`.
        token_count: A document's token count; null counts as zero. The documents are scanned twice,
            so materialize token counts and margin values that are expensive to compute.
        budget: The target token count, as a multiple of the input token count.
        max_repeats: The maximum sampling rate.
        rate_column: The name of an optional output column for each document's sampling rate.

    Warns:
        UnreachableTargetWarning: If the fit converges without meeting the targets. The message
            reports the remaining error.
    """
    # Hash the values so that the cell key has a fixed size, however long they are.
    levels = [xxhash64(value.isNull(), value) for value, _ in margins]
    weights = [_explicit_weight(value, target) for value, target in margins]
    cells = stored(
        documents.select(
            array(levels).alias("levels"),
            array(weights).alias("weights"),
            coalesce(token_count.cast("long"), lit(0)).alias("tokens"),
        )
        .groupBy("levels", "weights")
        .agg(F.sum("tokens").cast("double").alias("tokens"))
    )
    rates = _rake(cells, [target for _, target in margins], budget, max_repeats)

    join_key = unique_column_name(documents, "cell")
    rate = unique_column_name(documents, "rate")
    rates = rates.select(xxhash64("levels").alias(join_key), col("rate").alias(rate))
    with_rates = documents.join(
        broadcast_if_small(rates), xxhash64(array(levels)) == col(join_key)
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 11) / 2.0**53
    )
    copies = array_repeat(col(rate), ceil(col(rate) - uniform).cast("int"))
    sampled = with_rates.withColumn(rate, explode(copies)).drop(join_key)
    if rate_column is None:
        return sampled.drop(rate)
    return sampled.withColumn(rate_column, col(rate)).drop(*{rate} - {rate_column})


def _explicit_weight(value: Column, target: Target) -> Column:
    """Look up the target's explicit weight for a value, or return null if there is none."""
    weights = target.weights if isinstance(target, SubsetWeights) else target
    null_weight = lit(None)
    if not isinstance(weights, Mapping):
        return null_weight.cast("double")
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Target weights must be finite and not negative")
    entries = [
        (lit(key), lit(float(weights[key]))) for key in weights if key is not None
    ]
    lookup = (
        try_element_at(create_map(*chain(*entries)), value) if entries else null_weight
    )
    return when(value.isNull(), weights.get(None)).otherwise(lookup).cast("double")


def _target_shares(
    cells: DataFrame, margin: int, target: Target, previous_shares: list[DataFrame]
) -> DataFrame:
    """Compute the target ``share`` of all tokens for each ``level`` of a margin that has tokens."""
    level = col("levels")[margin].alias("level")
    tokens = col("tokens")
    weight = col("weight")
    cells = cells.filter(tokens > 0)
    token_sum = F.sum(tokens).alias("tokens")
    if isinstance(target, ConditionalTemperature):
        pairs = cells.groupBy(col("levels")[target.margin].alias("outer"), level).agg(
            token_sum
        )
        pairs = _with_outer_aggregate(stored(pairs), F.max(tokens).alias("largest"))
        boost = F.pow(tokens / col("largest"), target.exponent - 1)
        pairs = pairs.withColumn("weight", tokens * least(boost, lit(target.max_boost)))
        outer_shares = broadcast_if_small(
            previous_shares[target.margin].toDF("outer", "share")
        )
        joined = _with_outer_aggregate(pairs, F.sum(weight).alias("total")).join(
            outer_shares, "outer"
        )
        share = F.sum(col("share") * weight / col("total")).alias("share")
        return stored(joined.groupBy("level").agg(share))

    explicit_weight = F.max(col("weights")[margin])
    level_weight = (
        explicit_weight
        if isinstance(target, Mapping | SubsetWeights)
        else F.pow(F.sum(tokens), target)
    )
    levels = stored(cells.groupBy(level).agg(token_sum, level_weight.alias("weight")))
    totals = levels.agg(
        F.sum(tokens), F.sum(when(weight.isNotNull(), tokens)), F.sum(weight)
    )
    n_tokens, n_subset_tokens, total_weight = totals.first()
    share = weight / (total_weight or 1)
    default_share = lit(0.0)
    if isinstance(target, SubsetWeights):
        share = share * (n_subset_tokens or 0) / n_tokens
        default_share = tokens / n_tokens
    return levels.select("level", coalesce(share, default_share).alias("share"))


def _with_outer_aggregate(pairs: DataFrame, aggregate: Column) -> DataFrame:
    return pairs.join(
        broadcast_if_small(pairs.groupBy("outer").agg(aggregate)), "outer"
    )


def _rake(
    cells: DataFrame, targets: list[Target], budget: float, cap: float
) -> DataFrame:
    """Fit the margins until they are met or stop improving, and return ``levels`` and ``rate``.

    Local and distributed sweeps perform the same arithmetic. Small inputs are fitted on the driver
    to avoid running a Spark job per step.
    """
    n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
    cells = cells.withColumn("rate", lit(float(min(budget, cap))))
    if not total_tokens or not budget:
        return cells
    shares, target_tokens = [], budget * total_tokens
    for margin, target in enumerate(targets):
        shares.append(_target_shares(cells, margin, target, shares))
    run_sweeps = _local_sweeps if n_cells <= MAX_LOCAL_CELLS else _distributed_sweeps
    for rates, max_error, delta in run_sweeps(
        cells.drop("weights"), shares, target_tokens, cap
    ):
        if (
            max_error <= TOLERANCE * target_tokens
            or delta <= TOLERANCE * target_tokens / 100
        ):
            break
    if max_error > math.sqrt(TOLERANCE) * target_tokens:
        message = f"The targets are missed by {max_error / target_tokens:.1%} of the tokens wanted"
        warnings.warn(message, UnreachableTargetWarning, stacklevel=3)
    return (
        rates
        if isinstance(rates, DataFrame)
        else cells.sparkSession.createDataFrame(rates)
    )


def _local_sweeps(
    cells: DataFrame, shares: list[DataFrame], wanted: float, cap: float
) -> Iterator:
    """Yield each sweep's rates, with its largest margin error and total change in tokens."""
    table = cells.toArrow()
    levels, tokens, rates = numpy_columns(table, "levels", "tokens", "rate")
    margins = []
    for hashes, margin_shares in zip(np.stack(levels).T, shares):
        unique_hashes, level_indices = np.unique(hashes, return_inverse=True)
        share_by_level = dict(margin_shares.collect())
        margins.append(
            (
                level_indices,
                wanted
                * np.array(
                    [share_by_level.get(h, 0.0) for h in unique_hashes.tolist()]
                ),
            )
        )
    while True:
        previous_rates, max_error = rates, 0.0
        for level_indices, targets in margins:
            expected = np.bincount(level_indices, tokens * rates)
            max_error = max(max_error, np.abs(expected - targets).sum())
            factors = np.divide(
                targets, expected, out=np.ones_like(targets), where=expected > 0
            )
            rates = np.minimum(rates * factors[level_indices], cap)
        delta = tokens @ np.abs(rates - previous_rates)
        yield pa.table({"levels": table["levels"], "rate": rates}), max_error, delta


def _distributed_sweeps(
    cells: DataFrame, shares: list[DataFrame], wanted: float, cap: float
) -> Iterator:
    """Run the sweeps of :func:`_local_sweeps` as aggregations and joins, for any number of cells."""
    tokens = col("tokens")
    rate = col("rate")
    target = nvl("share", lit(0.0)) * wanted
    while True:
        cells = cells.withColumn("before", rate)
        max_error = 0.0
        for margin, margin_shares in enumerate(shares):
            level = col("levels")[margin]
            totals = cells.groupBy(level.alias("level")).agg(
                F.sum(tokens * rate).alias("expected")
            )
            totals = stored(totals.join(margin_shares, "level", "left"))
            max_error = max(
                max_error, totals.agg(F.sum(F.abs(target - col("expected")))).first()[0]
            )
            factor = coalesce(try_divide(target, "expected"), lit(1.0))
            joined = cells.join(broadcast_if_small(totals), level == col("level"))
            scaled = joined.withColumn("rate", least(rate * factor, lit(cap)))
            cells = stored(scaled.select(cells.columns))
        yield cells, max_error, cells.agg(
            F.sum(tokens * F.abs(rate - col("before")))
        ).first()[0]
