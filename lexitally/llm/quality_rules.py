"""Rule-based quality filtering with statistically calibrated cutoffs, using only built-in expressions.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). A quarter of the labelled
documents are used to fit an initial cutoff for each rule. Relaxing all cutoffs together gives a
sequence of increasingly lenient filters. On the holdout set, each stratum selects the strictest
step whose false rejection count passes an exact binomial test. The steps are nested, which makes
this a fixed-sequence test, and the error level is Bonferroni-corrected across strata.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    exp,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    lead,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lexitally.llm.columns import (
    WHITE_SPACE,
    index_array,
    let,
    unique_column_name,
    text_or_empty,
    words,
)
from lexitally.llm.frames import stored
from lexitally.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GRADES = 1000
STEPS = 100
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_METRIC_COLUMNS = ("n_lines", "n_capitals")


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the quality metric columns and the ``base_failed`` flag without a shuffle.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>`` and ``n_capitals`` uppercase letters. ``n_lines`` counts non-blank
    lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any trigram that occurs more than once.

    A text fails the base rule if it has fewer than 50 words or more than half of them are repeated.
    Null and empty texts have all-zero metrics and therefore fail. Duplicate rows are preserved.
    """
    text = text_or_empty()
    metrics_col = unique_column_name(documents, "counts")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def compute_metrics(parts: Column) -> Column:
        values = (
            size(parts["words"]),
            length(array_join(parts["words"], "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(parts["lines"]) - size(array_distinct(parts["lines"])),
            _count_repeated_words(parts["words"]),
            size(parts["lines"]),
            regexp_count(text, lit(r"\p{Lu}")),
        )
        names = METRIC_COLUMNS + EXTRA_METRIC_COLUMNS
        return struct(
            *(value.cast("long").alias(name) for value, name in zip(values, names))
        )

    parts = struct(words(text).alias("words"), lines.alias("lines"))
    # Explode a single-element array so downstream filters don't recompute the struct per metric.
    metrics_df = documents.withColumn(
        metrics_col, explode_outer(transform(array(parts), compute_metrics))
    )
    metrics_df = metrics_df.withColumns(
        {n: col(metrics_col)[n] for n in METRIC_COLUMNS + EXTRA_METRIC_COLUMNS}
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return metrics_df.drop(metrics_col).withColumn("base_failed", base_failed)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: Column,
    *,
    risk: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """Calibrate ``cutoffs`` for each stratum using all labelled documents.

    With probability ``1 - error_level``, simultaneously across strata, the cutoffs reject at most a
    fraction ``risk`` of the good documents that pass the base rule. Strata with too few labels for
    this guarantee are omitted. The other columns are ``stratum``, the selected ``step``, the holdout
    counts ``n_good`` and ``n_rejected``, and ``max_rejected``, the most rejections the test allows.

    Args:
        metrics_df: Output of :func:`add_quality_metrics`. Null is treated as a separate stratum.
        labels: ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values are ignored,
            conflicting labels resolve to good, and duplicate rows in either table count once.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg((F.max("quality") == 1).alias("good"))
    graded = metrics_df.filter(~col("base_failed")).select(
        "doc_id",
        stratum.alias("stratum"),
        *(g.alias(rule) for rule, g in _grades().items()),
    )
    labelled = stored(graded.join(valid_labels, "doc_id").distinct())
    is_train = pmod(xxhash64(col("doc_id").cast("long")), lit(4)) == 0
    initial_cutoffs = _propose_cutoffs(labelled.filter(is_train))

    def relax_cutoff(rule: str, step: Column) -> Column:
        return (
            initial_cutoffs[rule]
            + floor(step * (GRADES - initial_cutoffs[rule]) / STEPS)
        ).cast("int")

    def get_min_passing_step(rule: str) -> Column:
        return ceil(
            (col(rule) - initial_cutoffs[rule])
            * STEPS
            / max(1, GRADES - initial_cutoffs[rule])
        )

    first_passing_step = greatest(
        lit(0), *map(get_min_passing_step, initial_cutoffs)
    ).alias("first_pass")
    strata = stored(
        labelled.filter(~is_train & col("good"))
        .groupBy("stratum", first_passing_step)
        .count()
        .groupBy("stratum")
        .agg(
            F.sum("count").alias("n_good"),
            collect_list(struct("first_pass", "count")).alias("histogram"),
        )
    )

    def count_rejected(step: Column) -> Column:
        rejected_bins = F.filter("histogram", lambda x: x["first_pass"] > step)
        return aggregate(
            rejected_bins, lit(0).cast("long"), lambda acc, x: acc + x["count"]
        )

    max_rejected = max_rejections(
        col("n_good"), risk, error_level / max(1, strata.count())
    )
    steps = sequence(lit(0), lit(STEPS))
    strictest_step = array_min(
        F.filter(steps, lambda s: count_rejected(s) <= col("max_rejected"))
    )
    calibrated = strata.withColumn("max_rejected", max_rejected).withColumn(
        "step", strictest_step
    )
    cutoffs = struct(
        *(relax_cutoff(rule, col("step")).alias(rule) for rule in initial_cutoffs)
    )
    calibrated = calibrated.withColumns(
        {"n_rejected": count_rejected(col("step")), "cutoffs": cutoffs}
    )
    return stored(calibrated.drop("histogram")).filter(col("step").isNotNull())


def apply_cutoffs(
    metrics_df: DataFrame, cutoffs: DataFrame, stratum: Column
) -> DataFrame:
    """Add the ``failed_rules`` and ``kept`` columns. A grade equal to its cutoff passes.

    Only the base rule applies to strata without cutoffs.
    """
    join_key = unique_column_name(metrics_df, "stratum")
    cutoffs_col = unique_column_name(metrics_df, "cutoffs")
    lookup = cutoffs.select(
        col("stratum").alias(join_key), col("cutoffs").alias(cutoffs_col)
    )
    joined = metrics_df.join(
        broadcast_if_small(lookup), stratum.eqNullSafe(col(join_key)), "left"
    )
    violations = [
        when(grade > col(cutoffs_col)[rule], rule) for rule, grade in _grades().items()
    ]
    failed_rules = array_compact(array(violations))
    passes_all_rules = ~col("base_failed") & (size(failed_rules) == 0)
    return joined.withColumns(
        {"failed_rules": failed_rules, "kept": passes_all_rules}
    ).drop(join_key, cutoffs_col)


def max_rejections(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with ``P(Binomial(trials, risk) <= k) <= alpha``, or -1 if none exists."""
    if not (0 < risk < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "The risk must lie between 0 and 1, and the error level below one half"
        )

    def add_term(state: Column, k: Column) -> Column:
        tail = state["tail"] + exp(state["log_term"])
        log_term = state["log_term"] + log((trials - k) / (k + 1) * (risk / (1 - risk)))
        max_k = when(tail <= alpha, k).otherwise(state["largest"])
        return struct(
            log_term.alias("log_term"), tail.alias("tail"), max_k.alias("largest")
        )

    initial_state = struct(
        (trials * log1p(lit(-risk))).alias("log_term"),
        lit(0.0).alias("tail"),
        lit(-1).alias("largest"),
    )
    # Stop at the mean: beyond it the CDF exceeds 0.5, and therefore alpha.
    k_values = sequence(lit(0), floor(trials * risk).cast("int"))
    return aggregate(k_values, initial_state, add_term)["largest"]


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        content = concat_ws(" ", *(all_words[start + offset] for offset in range(3)))
        return struct(content.alias("content"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous, following = (
                get(sorted_trigrams, index + offset)["content"] for offset in (-1, 1)
            )
            return (trigram["content"] == previous) | (trigram["content"] == following)

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate)["start"],
            lambda n: sequence(n, n + 2),
        )
        return size(array_distinct(flatten(positions)))

    return let(
        sort_array(transform(index_array(size(all_words) - 2), build_trigram)),
        count_covered_words,
    )


def _grades() -> dict[str, Column]:
    """Return each rule's grade from the metric columns, from 0 to ``GRADES``. Higher is worse."""

    def scaled_ratio(numerator: Column | str, denominator: str) -> Column:
        return floor(try_divide(numerator, denominator) * GRADES).cast("int")

    return {
        "symbols": scaled_ratio("n_symbols", "word_chars"),
        "capitals": scaled_ratio("n_capitals", "word_chars"),
        "duplicate_lines": scaled_ratio("n_dup_lines", "n_lines"),
        "repeated_words": scaled_ratio("n_repeat_words", "n_words"),
        "short_words": scaled_ratio("n_words", "word_chars"),
        "long_words": scaled_ratio(col("word_chars") - col("n_words"), "word_chars"),
    }


def _propose_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Return the cutoff for each rule that maximizes the gain: bad minus good documents rejected.

    The cutoff is the midpoint of two observed grades, or ``GRADES`` if none has a positive gain.
    """
    rules = list(_grades())
    gain_by_grade = (
        labelled.unpivot("good", rules, "rule", "grade")
        .groupBy("rule", "grade")
        .agg(F.sum(when(col("good"), -1).otherwise(1)).alias("gain"))
    )
    grade_window = Window.partitionBy("rule").orderBy(desc("grade"))
    candidates = gain_by_grade.select(
        "rule",
        F.sum("gain").over(grade_window).alias("gain"),
        floor((col("grade") + lead("grade").over(grade_window)) / 2).alias("cutoff"),
    )
    valid_candidates = candidates.filter((col("gain") > 0) & col("cutoff").isNotNull())
    best_cutoffs = valid_candidates.groupBy("rule").agg(
        F.max(struct("gain", "cutoff"))["cutoff"]
    )
    return dict.fromkeys(rules, GRADES) | dict(best_cutoffs.collect())
