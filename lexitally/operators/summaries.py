"""Extractive summarization by greedy coverage of each document's frequent words.

A normal-sized document is summarized in a single task. Large documents stay distributed, and each
pass collects only their top candidate lines. Marginal gains never increase, so selection can
continue among those candidates as long as the next line ranks no worse than the last one collected.
Both strategies produce the same result.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
)

from lexitally.functions.text import tokens
from lexitally.operators.counting import count_words, document_totals
from lexitally.operators.joins import broadcast_if_small, salted_join, fixed_salt_join
from lexitally.operators.ordering import top_n_per_group
from lexitally.session import get_shuffle_partitions
from lexitally.storage.scratch import store
from lexitally.vocabulary import Vocabulary

MAX_GATHERED_BYTES = 4 << 20
LINE_OVERHEAD_BYTES = 32
# Up to this limit, Spark applies a top-N filter within each task before the shuffle.
OFFERED_LINES = 1000

_SELECTION_SCHEMA = "doc string, total bigint, gain bigint, size int, text binary"
_SELECTION_ARROW_TYPE = pa.struct(
    {"doc": "str", "total": "i8", "gain": "i8", "size": "i4", "text": "binary"}
)


class CandidateLine(NamedTuple):
    """A candidate line and its word weights. ``loss`` is negated gain, so the best sorts first."""

    loss: int
    size: int
    text: bytes
    weights: dict[str, int]


def summarize(
    lines: DataFrame, vocabulary: Vocabulary, max_tokens: int = 50
) -> DataFrame:
    """Select summary lines for each ``doc``.

    Each row has ``pick_no``, ``text``, ``size``, ``gain`` and cumulative ``coverage``.

    An out-of-vocabulary word is weighted by its count in the document until a selected line covers
    it. Each step selects the highest-weight line that still fits within ``max_tokens``, breaking
    ties by fewest tokens and then by text. Documents with no eligible line are omitted.
    """
    lines = lines.select("doc", "text").filter(col("text") != "")
    doc_sizes = lines.groupBy("doc").agg(
        F.sum(octet_length("text") + LINE_OVERHEAD_BYTES).alias("n")
    )
    if not vocabulary.is_inline:
        selections = list(_select_multi_pass(lines, vocabulary, max_tokens))
    elif (
        large_docs := store(doc_sizes.filter(col("n") > MAX_GATHERED_BYTES))
    ).isEmpty():
        selections = [_select_single_pass(lines, vocabulary, max_tokens)]
    else:
        large_docs = broadcast_if_small(large_docs)
        selections = [
            _select_single_pass(
                lines.join(large_docs, "doc", "left_anti"), vocabulary, max_tokens
            )
        ]
        selections += _select_multi_pass(
            lines.join(large_docs, "doc", "left_semi"), vocabulary, max_tokens
        )

    selection_window = Window.partitionBy("doc").orderBy(desc("gain"), "size", "text")
    return reduce(DataFrame.union, selections).select(
        "doc",
        row_number().over(selection_window).alias("pick_no"),
        col("text").cast("string"),
        "size",
        "gain",
        (F.sum("gain").over(selection_window) / col("total")).alias("coverage"),
    )


def select_lines_greedily(
    lines: list[CandidateLine], token_budget: int, is_complete: bool = True
) -> Iterator[CandidateLine]:
    """Select greedily from distinct lines, recomputing a gain only when its line tops the heap.

    Args:
        is_complete: If false, other lines may exist that rank no better than the worst one given.
    """
    heap, covered_words = sorted(lines), set()
    cutoff = None if is_complete else heap[-1][:3]
    while heap and (is_complete or heap[0][:3] <= cutoff):
        line = heapq.heappop(heap)
        if line.size > token_budget:
            continue
        loss = -sum(
            weight for word, weight in line.weights.items() if word not in covered_words
        )
        if loss and loss == line.loss:
            yield line
            token_budget -= line.size
            covered_words.update(line.weights)
        elif loss:
            heapq.heappush(heap, line._replace(loss=loss))


def _select_single_pass(
    lines: DataFrame, vocabulary: Vocabulary, token_budget: int
) -> DataFrame:
    stop_words = frozenset(vocabulary.words)

    def select_lines(rows: list[dict]) -> tuple[int, Iterable[CandidateLine]]:
        counts = Counter(
            word for row in rows for word in row["words"] if word not in stop_words
        )
        candidates = []
        for text, words in {row["text"]: row["words"] for row in rows}.items():
            if len(words) <= token_budget:
                weights = {word: counts[word] for word in words if word in counts}
                candidates.append(
                    CandidateLine(-sum(weights.values()), len(words), text, weights)
                )
        return counts.total(), select_lines_greedily(candidates, token_budget)

    partitioned = lines.repartition(get_shuffle_partitions(lines.sparkSession), "doc")
    return _select_per_document(
        partitioned.withColumn("words", tokens("text")), select_lines
    )


def _select_multi_pass(
    lines: DataFrame, vocabulary: Vocabulary, token_budget: int
) -> Iterator[DataFrame]:
    """Yield the lines selected in each pass.

    Every pass selects a line from each unfinished document, so at most ``token_budget`` passes run.
    """

    def select_lines(rows: list[dict]) -> tuple[int, Iterable[CandidateLine]]:
        candidates = [
            CandidateLine(-r["gain"], r["size"], r["text"], dict(r["weights"]))
            for r in rows
        ]
        return rows[0]["total"], select_lines_greedily(
            candidates, rows[0]["room"], len(rows) < OFFERED_LINES
        )

    gain = aggregate(map_values("weights"), lit(0).cast("long"), lambda acc, x: acc + x)
    remaining = store(_build_weighted_lines(lines, vocabulary, token_budget))
    while True:
        sort_cols = [desc("gain"), "size", "text"]
        candidates = top_n_per_group(
            remaining.withColumn("gain", gain), ["doc"], sort_cols, OFFERED_LINES
        )
        yield (selected := store(_select_per_document(candidates, select_lines)))

        covered_words = flatten(collect_list(tokens(col("text").cast("string")))).alias(
            "covered"
        )
        progress = selected.groupBy("doc").agg(
            covered_words, F.sum("size").alias("used")
        )
        uncovered_weights = map_filter(
            "weights", lambda word, _: ~array_contains("covered", word)
        )
        column_updates = {
            "weights": uncovered_weights,
            "room": col("room") - col("used"),
        }
        updated = remaining.join(
            broadcast_if_small(store(progress)), "doc"
        ).withColumns(column_updates)
        remaining = store(
            updated.filter("size <= room AND size(weights) > 0")[remaining.columns]
        )
        if remaining.isEmpty():
            return


def _build_weighted_lines(
    lines: DataFrame, vocabulary: Vocabulary, token_budget: int
) -> DataFrame:
    """Return distinct lines within budget that have a gain, with ``weights`` and doc ``total``."""
    counts = store(
        vocabulary.mark(count_words(lines)).filter(~col("is_hit")).drop("is_hit")
    )
    distinct_lines = lines.distinct().withColumn("words", tokens("text"))
    candidates = store(distinct_lines.withColumn("line", monotonically_increasing_id()))
    candidates = candidates.filter(F.size("words") <= token_budget)

    words = candidates.select(
        "doc", "line", explode(array_distinct("words")).alias("word")
    )
    weighted = salted_join(
        words, counts, ["doc", "word"], fact_rows="cnt", spread_by="line"
    )
    weights = map_from_entries(collect_list(struct("word", "cnt"))).alias("weights")
    totals = store(document_totals(counts).select("doc", col("tokens").alias("total")))
    sized_lines = candidates.withColumns(
        {"size": F.size("words"), "room": lit(token_budget)}
    ).drop("words")
    return fixed_salt_join(sized_lines, totals, "doc").join(
        weighted.groupBy("line").agg(weights), "line"
    )


def _select_per_document(df: DataFrame, pick: Callable) -> DataFrame:
    """Group rows by document and apply ``pick`` to each group. Groups must be bounded in size."""
    df = df.withColumn("text", col("text").cast("binary"))
    grouped = df.groupBy("doc").agg(collect_list(struct(df.drop("doc").columns)))
    return grouped.toDF("doc", "rows").mapInArrow(
        partial(_select_in_partition, pick), _SELECTION_SCHEMA
    )


def _select_in_partition(
    pick: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for doc, rows in zip(batch["doc"].to_pylist(), batch["rows"]):
            total, selected = pick(rows.as_py())
            records += [
                (doc, total, -line.loss, line.size, line.text) for line in selected
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(records, _SELECTION_ARROW_TYPE))
