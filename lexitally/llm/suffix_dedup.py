"""Exact substring deduplication at the byte or word level.

There are two rules. A *repeat* is a substring of a minimum byte length that also occurs at another
position. A *shared passage* is a sequence of a minimum number of words, regardless of their length,
that also occurs in another document.

Most text is unique, so a prefilter first excludes windows whose minimizer occurs at only one
position; such a window cannot have a duplicate. It also excludes the interior of long periodic
text, which is known to repeat. The suffixes of the remaining text are ranked by
:mod:`lexitally.llm.prefix_doubling`.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    arrow_udf,
    col,
    explode,
    flatten,
    inline,
    length,
    lit,
    nvl,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from lexitally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_chunk_slices,
    utf8_bytes,
)
from lexitally.llm.columns import WHITE_SPACE, let, unique_column_name, text_or_empty
from lexitally.llm.frames import map_sorted_groups, numpy_columns, stored
from lexitally.llm.minimizers import MAX_WINDOW, MinimizerRuns, find_minimizer_runs
from lexitally.llm.prefix_doubling import find_shared_suffixes, find_tied_suffixes
from lexitally.llm.word_hashes import WordSpans, is_non_whitespace
from lexitally.operators.joins import broadcast_if_small, salted_join
from lexitally.storage.scratch import workspace

PORTION_BYTES = 2 << 20

_PARTITION_BITS = 40
_CODE_BYTES = 8
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_repeats(
    documents: DataFrame, min_bytes: int = 400, seed_bytes: int = 50
) -> DataFrame:
    """Add ``repeats``: the maximal byte spans of each text covered by repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also starts at another position, in
    the same row or any other, overlapping or not. Every occurrence is marked, including all copies
    of a duplicate row. Spans are sorted and have a zero-based ``start`` and an exclusive ``stop``.
    Null, empty and shorter texts have no spans, and matches never cross text boundaries.

    Args:
        seed_bytes: The initial length for prefix doubling. It does not affect the result.
    """
    corpus = IndexedCorpus(documents)
    return corpus.with_spans({"repeats": corpus.repeats(min_bytes, seed_bytes)})


def bytes_outside_repeats(text: Column, repeats: Column) -> Column:
    """Return the bytes of a text outside the spans. Multi-byte characters may be split."""
    return _remove_spans(text, repeats, lambda content, place: place).cast("binary")


def covered(spans: Column) -> Column:
    """Return the total length, in bytes or words, of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["stop"] - s["start"]
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans of :func:`find_repeats` from ``text`` and drop rows that become empty.

    A character is removed if its last byte is, so the text stays valid UTF-8. Rows without repeats,
    including null and empty texts, are unchanged, as are all other columns.
    """
    corpus = IndexedCorpus(documents)
    repeats_col = unique_column_name(documents, "repeats")
    annotated = corpus.with_spans({repeats_col: corpus.repeats(min_bytes)})
    repeats = col(repeats_col)
    text = col("text")
    no_repeats = size(repeats) == 0
    annotated = annotated.filter(no_repeats | (covered(repeats) < octet_length(text)))
    remaining = when(no_repeats, text).otherwise(
        _remove_spans(text, repeats, _character_start)
    )
    return annotated.withColumn("text", remaining).drop(repeats_col)


def find_shared_passages(
    documents: DataFrame, min_words: int = 51, seed_words: int = 13
) -> DataFrame:
    """Add ``passages``: the maximal word spans of each text covered by shared passages.

    Words are split on ASCII whitespace and indexed from 0. A sequence of ``min_words`` words is
    shared if another row contains the same sequence, ignoring spacing. Repetition within a single
    text does not count. Duplicate rows share everything, while null, empty and shorter texts share
    nothing. Words of eight bytes or more are compared by a 61-bit hash.

    The ``copied`` column holds spans for only the sequences that also occur in an earlier row. Rows
    are ordered by id, nulls last, and then by a hash of their text.

    Args:
        seed_words: The initial length for prefix doubling. It does not affect the result.
    """
    corpus = IndexedCorpus(documents)
    passages, copied = corpus.shared_passages(min_words, seed_words)
    return corpus.with_spans({"passages": passages, "copied": copied})


def remove_shared_passages(
    documents: DataFrame, min_words: int = 51, keep_first_above: float = 2 / 3
) -> DataFrame:
    """Remove :func:`find_shared_passages` spans from ``text`` and drop rows that become empty.

    Each word is removed with its trailing whitespace. Rows without shared passages, including null
    and empty texts, are unchanged, as are all other columns.

    Args:
        keep_first_above: A row that would lose more than this fraction of its words is treated as
            the passage's source or a near duplicate, rather than a page with boilerplate. It loses
            only passages that occur in an earlier row, so the first such row stays intact. Use 0 to
            keep the first occurrence of every passage, or 1 to remove all occurrences.
    """
    corpus = IndexedCorpus(documents)
    span_cols = [
        unique_column_name(documents, prefix) for prefix in ("passages", "copied")
    ]
    annotated = corpus.with_spans(
        dict(zip(span_cols, corpus.shared_passages(min_words)))
    )
    text, (passages, copied) = col("text"), map(col, span_cols)

    def join_remaining_words(words: Column) -> Column:
        is_mostly_shared = covered(passages) > keep_first_above * size(words)
        spans = when(is_mostly_shared, copied).otherwise(passages)
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        parts = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return array_remove(array(array_join(flatten(parts), "")), "")

    word_pattern = lit(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+[{WHITE_SPACE}]*")
    remaining = let(regexp_extract_all(text, word_pattern, 0), join_remaining_words)
    # Explode an array of zero or one texts: filtering on the new text would evaluate it twice.
    texts = when(size(passages) > 0, remaining).otherwise(array(text))
    return annotated.withColumn("text", explode(texts)).drop(*span_cols)


class IndexedCorpus:
    """Documents with global byte and word positions, materialized once for use by several rules.

    Each rule returns materialized tables of ``base`` and ``spans`` and frees its intermediate data.
    """

    def __init__(self, documents: DataFrame):
        self._spark = documents.sparkSession
        self._name = unique_column_name(documents, "place")
        text = text_or_empty()
        fields = _first_position(octet_length(text)).alias("base"), xxhash64(
            text
        ).alias("hash")
        # Positions depend on row order, so materialize them to disk before any use.
        self._rows = stored(documents.withColumn(self._name, struct(*fields)))
        self._base = col(self._name)["base"]
        content = text.cast("binary").alias("content")
        self._texts = self._rows.select(self._base.alias("base"), content)

    def repeats(self, min_bytes: int, seed_bytes: int = 50) -> DataFrame:
        """Compute the spans for :func:`find_repeats`."""
        _check_lengths(min_bytes, seed_bytes)
        with workspace(self._spark) as keep:
            all_runs = _minimizer_runs(self._texts, utf8_bytes, min_bytes)
            candidates = self._suspected(all_runs, F.sum("places") > 1, min_bytes)
            regions = candidates.select("base", "content", inline("spans")).select(
                "base",
                (col("base") + col("start")).alias("position"),
                _slice_content(col("content"), col("start"), col("stop")).alias(
                    "content"
                ),
            )
            tied = find_tied_suffixes(regions, min_bytes, seed_bytes).drop("rank")
            runs = tied.union(all_runs.filter("period > 0").select(tied.columns))
            return keep(
                _merge_runs_into_spans(runs.withColumn("period", lit(0)), min_bytes)
            )

    def shared_passages(
        self, min_words: int, seed_words: int = 13
    ) -> tuple[DataFrame, DataFrame]:
        """Compute the ``passages`` and ``copied`` spans for :func:`find_shared_passages`."""
        _check_lengths(min_words, seed_words)
        sort_keys = col("doc_id").isNull(), "doc_id", col(self._name)["hash"]
        doc_order = self._rows.select(self._base, struct(*sort_keys)).toDF(
            "base", "seniority"
        )
        with workspace(self._spark) as keep:
            all_runs = _minimizer_runs(self._texts, _word_codes, min_words)
            candidates = self._suspected(
                all_runs, F.min("base") != F.max("base"), min_words
            )
            schema = "base long, position long, content binary"
            regions = stored(candidates.mapInArrow(_encode_regions, schema))
            shared = find_shared_suffixes(
                regions, doc_order, min_words, seed_words, _CODE_BYTES
            )
            shared = shared.withColumn("period", lit(0))
            periodic = all_runs.filter("period > 0").withColumn("owner", col("base"))
            runs = shared.union(periodic.select(shared.columns))
            merged = keep(
                _merge_runs_into_spans(
                    runs, min_words, copied=col("owner") != col("base")
                )
            )
        return merged.drop("copied"), merged.select(
            "base", col("copied").alias("spans")
        )

    def with_spans(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Join each table's spans to the documents as a column with the given name."""
        df = self._rows
        for name, table in tables.items():
            base_col = unique_column_name(df, "base")
            spans_col = unique_column_name(df, "spans")
            table = broadcast_if_small(table.toDF(base_col, spans_col))
            joined = df.join(table, self._base == col(base_col), "left")
            df = joined.withColumn(
                name, nvl(spans_col, array().cast(_SPANS_TYPE))
            ).drop(base_col, spans_col)
        return df.drop(self._name)

    def _suspected(
        self, all_runs: DataFrame, is_recurring: Column, window: int
    ) -> DataFrame:
        """Return the texts with candidate duplicate ``spans``, based on recurring minimizers."""
        minimizers = all_runs.groupBy("minimizer").agg(
            is_recurring.alias("recurs"), F.count("*").alias("n")
        )
        recurring = stored(minimizers.filter("recurs").drop("recurs"))
        aperiodic = all_runs.filter("period = 0")
        runs = salted_join(
            aperiodic, recurring, ["minimizer"], fact_rows="n", spread_by="position"
        )
        return self._texts.join(
            broadcast_if_small(stored(_merge_runs_into_spans(runs, window))), "base"
        )


def _check_lengths(window: int, seed: int) -> None:
    if not (0 < window <= MAX_WINDOW and seed > 0):
        raise ValueError(f"Lengths must be from 1 to {MAX_WINDOW}, and seeds not empty")


def _first_position(n_bytes: Column) -> Column:
    @arrow_udf("long")
    def first_position(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        next_position = TaskContext.get().partitionId() << _PARTITION_BITS
        for lengths in batches:
            positions = next_position + lengths_to_offsets(lengths.to_numpy() + 1)
            next_position = positions[-1]
            yield pa.array(positions[:-1])

    return first_position.asNondeterministic()(n_bytes)


def _minimizer_runs(
    texts: DataFrame, symbols: Callable[[pa.Array], tuple], window: int
) -> DataFrame:
    """Return all runs of windows that share a minimizer, with the ``period`` of periodic runs."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["content"], PORTION_BYTES):
                data, offsets = symbols(batch["content"][chunk])
                runs = find_minimizer_runs(
                    data, offsets, window, core=window - window // 2
                )
                runs, periods = _split_periodic(data, runs, window)
                bases = batch["base"][chunk].to_numpy()[runs.text]
                yield pa.record_batch(
                    {
                        "minimizer": runs.minimizer,
                        "places": runs.places,
                        "base": bases,
                        "start": runs.start - offsets[runs.text],
                        "count": runs.count,
                        "period": periods,
                    }
                )

    schema = (
        "minimizer long, places long, base long, start long, count long, period long"
    )
    all_runs = stored(texts.mapInArrow(extract_runs, schema))
    return all_runs.withColumn("position", col("base") + col("start"))


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    words = WordSpans(data, offsets, is_non_whitespace(data))
    return words.codes(), words.offsets


def _encode_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word codes for each of a text's ``spans``."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["content"], PORTION_BYTES):
            (codes, offsets), spans = (
                _word_codes(batch["content"][chunk]),
                batch["spans"][chunk],
            )
            text_idx = np.repeat(np.arange(len(spans)), spans.value_lengths())
            starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
            bases = batch["base"][chunk].to_numpy()[text_idx]
            sizes = stops - starts
            content = binary_array(
                codes[concat_ranges(offsets[text_idx] + starts, sizes)],
                lengths_to_offsets(sizes),
            )
            yield pa.record_batch(
                {"base": bases, "position": bases + starts, "content": content}
            )


def _split_periodic(
    data: np.ndarray, runs: MinimizerRuns, window: int
) -> tuple[MinimizerRuns, np.ndarray]:
    """Split long periodic regions into separate runs and return all runs with their period, or 0.

    Ranking these windows would take one row per period. The first and last periods also remain in
    the adjacent runs, so identical windows elsewhere are still matched.
    """
    heads = np.column_stack(runs)
    middles = []
    tails = []
    periods = []
    for run_idx in np.flatnonzero(runs.count > 2 * window):
        run = MinimizerRuns(*heads[run_idx])
        text = data[run.start :][: run.count + window - 1]
        centre = run.count // 2
        probe = text[centre : centre + 2 * window].tobytes()
        period, misalignment = divmod(
            probe.find(probe[: len(probe) // 2], 1), data.itemsize
        )
        if period < 1 or misalignment:
            continue
        breaks = np.r_[
            -1, np.flatnonzero(text[period:] != text[:-period]), len(text) - period
        ]
        prev_break, next_break = breaks[
            np.searchsorted(breaks, centre) + np.array([-1, 0])
        ]
        first_period_start = prev_break + 1
        last_period_start = next_break - window + 1
        if first_period_start + period <= last_period_start:
            heads[run_idx] = run._replace(count=first_period_start + period)
            count = last_period_start + period - first_period_start
            middles.append(
                run._replace(start=run.start + first_period_start, count=count)
            )
            count = run.count - last_period_start
            tails.append(run._replace(start=run.start + last_period_start, count=count))
            periods.append(period)
    rows = np.vstack([*middles, heads, *tails])
    return MinimizerRuns(*rows.T), np.pad(
        np.int64(periods), (0, len(rows) - len(periods))
    )


def _merge_runs_into_spans(
    runs: DataFrame, window: int, **subsets: Column
) -> DataFrame:
    """Merge each document's window runs into ``spans``, plus one span column per subset."""
    subsets = {"spans": lit(True), **subsets}
    runs = runs.withColumns(subsets).select(
        "base", "position", "count", "period", *subsets
    )
    schema = ", ".join(["base long", *(f"{name} {_SPANS_TYPE}" for name in subsets)])
    merge = partial(_merge, window, list(subsets))
    return map_sorted_groups(runs, ["base"], ["position"], merge, schema)


def _merge(window: int, subsets: list[str], runs: pa.RecordBatch) -> pa.RecordBatch:
    columns = {"base": np.unique(runs["base"])}
    for name in subsets:
        bases, starts, counts = _select_subset_runs(runs, name)
        stops = np.maximum.accumulate(starts + counts + window - 1)
        first_runs = np.flatnonzero(starts > np.append(-1, stops)[:-1])
        bounds = (
            np.stack([starts[first_runs], np.maximum.reduceat(stops, first_runs)])
            - bases[first_runs]
        )
        spans = pa.StructArray.from_arrays(np.int32(bounds), ["start", "stop"])
        offsets = np.append(
            np.searchsorted(bases[first_runs], columns["base"]), len(first_runs)
        )
        columns[name] = pa.ListArray.from_arrays(np.int32(offsets), spans)
    return pa.record_batch(columns)


def _select_subset_runs(runs: pa.RecordBatch, subset: str) -> np.ndarray:
    """Return the bases, starts and counts of the runs in a subset, sorted by start.

    A periodic run is included if it shares a window with another run in the subset. The copies of
    that window then cover the whole periodic run, except for less than one period at either end.
    """
    names = "base", "position", "count", "period", subset
    bases, starts, counts, periods, in_subset = numpy_columns(runs, *names)
    aperiodic = in_subset & (periods == 0)
    stops = starts + counts
    overlaps = np.searchsorted(stops[aperiodic], starts, "right") < np.searchsorted(
        starts[aperiodic], stops
    )
    margins = np.maximum(periods - 1, 0)
    selected = np.stack([bases, starts + margins, counts - 2 * margins])
    selected = selected[:, aperiodic | (overlaps & (periods > 0))]
    return selected[:, np.argsort(selected[1], kind="stable")]


def _slice_content(content: Column, start: Column, stop: Column) -> Column:
    return substring(content, start + 1, stop - start)


def _remove_spans(
    text: Column, spans: Column, align: Callable[[Column, Column], Column]
) -> Column:
    """Concatenate the text outside the spans, adjusting bounds with ``align(content, place)``."""

    def join_parts(content: Column) -> Column:
        def slice_part(start: Column, stop: Column) -> Column:
            return _slice_content(
                content, align(content, start), align(content, stop)
            ).cast("string")

        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(content))
        return array_join(zip_with(starts, stops, slice_part), "")

    return let(text.cast("binary"), join_parts)


def _character_start(content: Column, place: Column) -> Column:
    """Return the start offset of the UTF-8 character containing the byte at ``place``."""

    def is_continuation(shift: int) -> Column:
        return substring(content, place - shift + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )

    shift = (
        when(~is_continuation(0), 0)
        .when(~is_continuation(1), 1)
        .when(~is_continuation(2), 2)
        .otherwise(3)
    )
    return place - shift
