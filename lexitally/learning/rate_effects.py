"""Penalised Poisson regression of each word's rate on author, genre and year.

Documents with the same author, genre and year have the same expected rates, so the corpus is
aggregated into such cells once. The higher-cardinality factor, usually the author, is never
collected to the driver. Its effects are profiled out: given the shared effects, a task finds each
level's optimal effect from that level's cells alone. This leaves a small problem per word, solved
by Newton's method vectorized across words, with one pass over the levels per iteration.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from lexitally.operators.counting import count_hits_with_oov
from lexitally.operators.matrices import MAX_CELLS, sum_over_batches
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

BASE_YEAR, TREND_YEARS = 2000, 10
TOLERANCE = 1e-5
MAX_ITERATIONS = 300

_FACTORS = ("author", "genre")
_EFFECTS_SCHEMA = (
    "word string, factor string, level string, cnt bigint, multiplier double"
)
# Relative floating-point error of a long sum, which limits the precision of any step.
_EPSILON = 1e-14


def rate_effects(
    lines: DataFrame, labels: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Estimate a ``multiplier`` per ``word``, ``factor`` and ``level``, with its observed ``cnt``.

    A document's expected count is its token count times the multipliers ``base``, ``author``,
    ``genre`` and, once per decade since 2000, ``trend``. All log multipliers except the base have a
    standard normal prior. Documents with no tokens and words that never occur are excluded.

    Args:
        labels: One row per ``doc`` to include, with ``author_id``, ``genre`` and ``pub_year``.
    """
    decades = ((col("pub_year").cast("double") - BASE_YEAR) / TREND_YEARS).alias(
        "decades"
    )
    author = col("author_id").cast("string").alias("author")
    labels = labels.select("doc", author, "genre", decades)
    counts = (
        count_hits_with_oov(lines, vocabulary).filter("cnt > 0").join(labels, "doc")
    )
    cells = store(
        counts.groupBy(*_FACTORS, "decades", "word").agg(F.sum("cnt").alias("cnt"))
    )

    stats = cells.agg(*map(count_distinct, _FACTORS), F.max(F.abs("decades"))).first()
    n_authors, n_genres, max_abs_decades = stats
    profiled_factor, shared_factor = (
        _FACTORS if n_authors >= n_genres else _FACTORS[::-1]
    )
    marginals = cells.groupBy("word", shared_factor).agg(
        F.sum("cnt"), F.sum(expr("cnt * decades"))
    )
    marginals, levels = marginals.collect(), store(
        _aggregate_by_level(cells, profiled_factor, shared_factor)
    )
    words = sorted({word for word, *_ in marginals} - {None})
    columns = {
        level: n for n, level in enumerate(sorted({row[1] for row in marginals}), 2)
    }

    spark = lines.sparkSession
    batch_size = max(1, MAX_CELLS // (len(columns) + 4) ** 2)
    results = [spark.createDataFrame([], _EFFECTS_SCHEMA).limit(0)]
    for start in range(0, len(words), batch_size):
        model = _Model(
            {word: n for n, word in enumerate(words[start : start + batch_size])},
            columns,
        )
        observed = model.observed(marginals)
        effects = _fit(
            model, levels, observed, sum(row[2] for row in marginals), max_abs_decades
        )
        results.append(
            spark.createDataFrame(model.shared_rows(shared_factor, observed, effects))
        )
        results.append(
            levels.mapInArrow(
                partial(model.own_rows, profiled_factor, effects), _EFFECTS_SCHEMA
            )
        )
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _Model:
    """Shared effects matrix layout: a row per word, and columns for base, trend and each level."""

    words: dict[str, int]
    columns: dict[str, int]

    def observed(self, marginals: Iterable[tuple]) -> np.ndarray:
        """Return sufficient statistics: each shared covariate summed over a word's occurrences."""
        sums = np.zeros((len(self.words), len(self.columns) + 2))
        for word, level, count, decades in marginals:
            if word in self.words:
                sums[self.words[word], [0, 1, self.columns[level]]] += (
                    count,
                    decades,
                    count,
                )
        return sums

    def expected(self, effects: np.ndarray, levels: pa.RecordBatch) -> np.ndarray:
        """Stack each word's negative Hessian, expected statistics and partial objective as rows."""
        sums = np.zeros((len(effects), effects.shape[1] + 2, effects.shape[1]))
        for level in levels.to_pylist():
            indices, design, counts, level_effects, means = self._solve(effects, level)
            expected_stats = means @ design
            # Schur complement: the level's effect absorbs part of any change in the shared effects.
            correction = (
                expected_stats[:, :, None]
                * expected_stats[:, None]
                / (expected_stats[:, :1, None] + 1)
            )
            sums[:, indices[:, None], indices] += (
                means[:, None] * design.T @ design - correction
            )
            sums[:, -2, indices] += expected_stats
            sums[:, -1, 0] += (
                counts * level_effects - expected_stats[:, 0] - level_effects**2 / 2
            )
        return sums

    def shared_rows(
        self, factor: str, observed: np.ndarray, effects: np.ndarray
    ) -> pa.Table:
        """Build the output rows for the shared effects."""
        names = [
            ("base", None),
            ("trend", None),
            *((factor, level) for level in self.columns),
        ]
        counts = observed.T[[0, 0, *self.columns.values()]]
        return pa.Table.from_batches(map(self._rows, *zip(*names), counts, effects.T))

    def own_rows(
        self, factor: str, effects: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the output rows for each level of the profiled factor."""
        for level in (level for batch in batches for level in batch.to_pylist()):
            yield self._rows(factor, level["level"], *self._solve(effects, level)[2:4])

    def _solve(self, effects: np.ndarray, level: dict) -> tuple[np.ndarray, ...]:
        """Solve for one level's optimal effects, given the shared effects.

        Returns:
            Its column indices, design matrix, word counts, effects and expected counts per cell.
        """
        shared_levels, decades, tokens = zip(
            *(cell.values() for cell in level["cells"])
        )
        level_columns, inverse = np.unique(
            [self.columns[name] for name in shared_levels], return_inverse=True
        )
        indices = np.append([0, 1], level_columns)
        design = np.column_stack(
            [np.ones(len(inverse)), decades, np.eye(len(level_columns))[inverse]]
        )
        counts_by_word = dict(level["counts"])
        counts = np.array([counts_by_word.get(word, 0) for word in self.words])

        log_means = effects[:, indices] @ design.T + np.log(tokens)
        log_total = np.logaddexp.reduce(log_means, axis=1)
        # Start above the root of this convex function so that Newton steps never overshoot.
        level_effects = np.minimum(
            np.log(counts + 1 + np.maximum(log_total, 0)) - log_total, counts
        )
        for _ in range(MAX_ITERATIONS):
            mean = np.exp(level_effects + log_total)
            level_effects -= (step := (mean + level_effects - counts) / (mean + 1))
            if step.max() < TOLERANCE**2:
                break
        return (
            indices,
            design,
            counts,
            level_effects,
            np.exp(log_means + level_effects[:, None]),
        )

    def _rows(
        self, factor: str, level: str | None, counts: np.ndarray, effects: np.ndarray
    ) -> pa.RecordBatch:
        names = [
            pa.array([name] * len(counts), pa.string()) for name in (factor, level)
        ]
        columns = [list(self.words), *names, np.int64(counts), np.exp(effects)]
        return pa.record_batch(
            columns, names=["word", "factor", "level", "cnt", "multiplier"]
        )


def _fit(
    model: _Model,
    levels: DataFrame,
    observed: np.ndarray,
    n_tokens: int,
    max_abs_decades: float,
) -> np.ndarray:
    """Run Newton's method for all words at once, halving any step that worsens its objective."""
    n_words, n_effects = observed.shape
    penalty = np.sign(np.arange(n_effects))
    scales = np.ones(n_effects)
    scales[1] = max(max_abs_decades, 1)
    effects, steps = np.zeros((2, n_words, n_effects))
    effects[:, 0], objective = np.log(observed[:, 0] / n_tokens), np.full(
        n_words, -np.inf
    )
    for _ in range(MAX_ITERATIONS):
        trial = effects + steps
        sums = sum_over_batches(
            levels, partial(model.expected, trial), (n_words, n_effects + 2, n_effects)
        )
        trial_objective = sums[:, -1, 0] + (
            (observed - penalty * trial / 2) * trial
        ).sum(axis=1)
        accepted = trial_objective >= objective - 100 * _EPSILON * np.abs(objective)
        effects[accepted], objective[accepted] = (
            trial[accepted],
            trial_objective[accepted],
        )

        gradients = (observed - sums[:, -2] - penalty * trial)[accepted, :, None]
        steps[accepted] = np.linalg.solve(
            sums[accepted, :-2] + np.diag(penalty), gradients
        )[..., 0]
        steps[~accepted] /= 2
        if (np.abs(steps) * scales <= TOLERANCE + _EPSILON * observed[:, :1]).all():
            return effects + steps
    raise RuntimeError(f"The rates have not settled after {MAX_ITERATIONS} passes")


def _aggregate_by_level(
    cells: DataFrame, profiled_factor: str, shared_factor: str
) -> DataFrame:
    """Return one row per ``level``, with the token totals of its ``cells`` and word ``counts``."""
    level = col(profiled_factor).alias("level")
    total = F.sum("cnt").alias("cnt")
    exposures = (
        cells.groupBy(level, shared_factor, "decades").agg(total).groupBy("level")
    )
    word_counts = cells.groupBy(level, "word").agg(total).groupBy("level")
    cell_array = sort_array(
        collect_list(struct(shared_factor, "decades", "cnt"))
    ).alias("cells")
    entries = collect_list(when(col("word").isNotNull(), struct("word", "cnt")))
    return exposures.agg(cell_array).join(
        word_counts.agg(map_from_entries(entries).alias("counts")), "level"
    )
