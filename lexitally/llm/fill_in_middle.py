"""Vectorized fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix, and the middle is moved to the end so that an
autoregressive model learns infilling. Texts are never sliced individually. All bytes of a part
shift by the same offset, so a cumulative sum over a difference array with one entry per part gives
the destination of every byte in a batch. A single scatter encodes the batch; a gather decodes it.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from lexitally.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    text_chunk_slices,
    utf8_bytes,
)
from lexitally.llm.columns import (
    seeded_random_uint32,
    unique_column_name,
    text_or_empty,
)
from lexitally.llm.word_hashes import WordSpans, is_non_whitespace

PORTION_BYTES = 1 << 20

FORMS = ("plain", "psm", "spm")
PLAIN, PSM, SPM = range(3)
PREFIX, MIDDLE, SUFFIX = range(3)

# Output order of the parts for each form.
_PART_ORDER = np.array(
    [(PREFIX, MIDDLE, SUFFIX), (PREFIX, SUFFIX, MIDDLE), (SUFFIX, PREFIX, MIDDLE)]
)
_RESULT_SCHEMA = "n long, form int, prefix_chars long, middle_chars long, output binary, restored binary"


@dataclass(frozen=True)
class Sentinels:
    """Sentinel strings that mark the start of the prefix, middle and suffix.

    No sentinel may contain another or end with the start of any sentinel. This prevents false
    matches at the boundary between text and sentinel, so every output decodes unambiguously.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        for (i, first), (j, second) in product(enumerate(self.encoded), repeat=2):
            overlaps = any(second.startswith(first[n:]) for n in range(1, len(first)))
            if overlaps or (i != j and first in second):
                raise ValueError(
                    f"The sentinels {first} and {second} cannot be told apart"
                )

    @property
    def encoded(self) -> tuple[bytes, bytes, bytes]:
        """The UTF-8 encoded sentinels, in prefix, middle, suffix order."""
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()


def fill_in_middle(
    documents: DataFrame,
    *,
    seed: int = 42,
    percent: int = 50,
    spm_percent: int = 80,
    sentinels: Sentinels = Sentinels(),
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``output`` column with each text's FIM training example, without a shuffle.

    A text has ``n_units`` units: each word with its leading ASCII whitespace, plus any trailing
    whitespace. Two split points on unit boundaries and the ``form`` are sampled from the SHA-256 of
    ``<seed>:<doc_id>``. The ``psm`` form writes prefix, suffix and middle, each after its sentinel;
    ``spm`` starts with the suffix; ``plain`` leaves the text unchanged. ``prefix_chars`` and
    ``middle_chars`` count code points and are null for plain texts.

    Null or empty texts are plain and produce an empty output. Texts containing a sentinel also stay
    plain, since they could not be restored. Equal split points give an empty middle. Texts are never
    truncated, duplicate rows produce identical output, and a null ID is hashed as an empty string.

    Args:
        percent: Percentage of texts to transform.
        spm_percent: Percentage of transformed texts that use the ``spm`` form.
        round_trip: Also add ``restored``, the output decoded as by :func:`restore_text`.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("Percentages must be from 0 to 100")
    draws = [seeded_random_uint32(seed, i) for i in range(4)]
    sampled_form = when(draws[2] % 100 >= percent, PLAIN).when(
        draws[3] % 100 < spm_percent, SPM
    )

    @arrow_udf(_RESULT_SCHEMA)
    def transform(
        texts: pa.Array, forms: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        forms, split_draws = forms.to_numpy(), np.column_stack(
            [first_draws, second_draws]
        )
        return pa.concat_arrays(
            [
                _transform(
                    texts[chunk],
                    forms[chunk],
                    split_draws[chunk],
                    sentinels,
                    round_trip,
                )
                for chunk in text_chunk_slices(texts, PORTION_BYTES)
            ]
        )

    temp_name = unique_column_name(documents, "transformed")
    result = col(temp_name)
    output_cols = {
        "n_units": result["n"],
        "form": lit(list(FORMS))[result["form"]],
        "prefix_chars": when(result["form"] != PLAIN, result["prefix_chars"]),
        "middle_chars": when(result["form"] != PLAIN, result["middle_chars"]),
        "output": result["output"].cast("string"),
    }
    if round_trip:
        output_cols["restored"] = result["restored"].cast("string")
    fim_expr = transform(
        text_or_empty().cast("binary"), sampled_form.otherwise(PSM), *draws[:2]
    )
    return (
        documents.withColumn(temp_name, fim_expr)
        .withColumns(output_cols)
        .drop(temp_name)
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Recover the original text from a :func:`fill_in_middle` output and its form.

    A null output is treated as empty, and any form other than ``psm`` or ``spm`` as plain. The job
    fails if an output's sentinels do not match its form.
    """

    @arrow_udf("binary")
    def decode(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        chunks, forms = text_chunk_slices(outputs, PORTION_BYTES), forms.to_numpy()
        return pa.concat_arrays(
            [decode_fim(outputs[chunk], forms[chunk], sentinels) for chunk in chunks]
        )

    form_id = (
        when(form == FORMS[PSM], PSM).when(form == FORMS[SPM], SPM).otherwise(PLAIN)
    )
    return decode(coalesce(output, lit("")).cast("binary"), form_id).cast("string")


def encode_fim(
    data: np.ndarray, sizes: np.ndarray, forms: np.ndarray, sentinels: Sentinels
) -> pa.Array:
    """Encode concatenated texts as FIM outputs, given the byte sizes of each text's three parts."""
    is_fim = forms != PLAIN
    rows = np.arange(len(forms))[:, None]
    sentinel_sizes = np.outer(is_fim, list(map(len, sentinels.encoded)))
    order = _PART_ORDER[forms]
    ends = np.empty_like(sizes)
    offsets = lengths_to_offsets((sentinel_sizes + sizes)[rows, order].ravel())
    ends[rows, order] = offsets[1:].reshape(-1, 3)
    targets = ends - sizes

    output = np.empty(offsets[-1], np.uint8)
    output[_destination_indices(sizes, targets)] = data
    for part, sentinel in enumerate(sentinels.encoded):
        output[targets[is_fim, part, None] + np.arange(-len(sentinel), 0)] = list(
            sentinel
        )
    return binary_array(output, offsets[::3])


def decode_fim(outputs: pa.Array, forms: np.ndarray, sentinels: Sentinels) -> pa.Array:
    """Invert :func:`encode_fim`, locating each part by its sentinel."""
    data, offsets = utf8_bytes(outputs)
    is_fim = forms != PLAIN
    rows = np.arange(len(forms))[:, None]
    starts = np.column_stack([offsets[:-1], offsets[1:], offsets[1:]])
    for part, sentinel in enumerate(sentinels.encoded):
        positions, text_indices = _occurrences(data, offsets, sentinel)
        if not np.array_equal(
            text_indices[is_fim[text_indices]], np.flatnonzero(is_fim)
        ):
            raise ValueError(f"A transformed text must hold {sentinel} exactly once")
        starts[is_fim, part] = positions[is_fim[text_indices]]

    ends = np.empty_like(starts)
    order = _PART_ORDER[forms]
    ends[rows, order] = np.column_stack([starts[rows, order[:, 1:]], offsets[1:]])
    targets = starts + np.outer(is_fim, list(map(len, sentinels.encoded)))
    sizes = ends - targets
    if (sizes < 0).any() or (starts.min(axis=1) != offsets[:-1]).any():
        raise ValueError("The sentinels of a transformed text do not fit its form")
    return binary_array(
        data[_destination_indices(sizes, targets)],
        lengths_to_offsets(sizes.sum(axis=1)),
    )


def _transform(
    texts: pa.Array,
    sampled_forms: np.ndarray,
    draws: np.ndarray,
    sentinels: Sentinels,
    round_trip: bool,
) -> pa.StructArray:
    data, offsets = utf8_bytes(texts)
    forms = np.where(np.diff(offsets) > 0, sampled_forms, PLAIN)
    for sentinel in sentinels.encoded:
        forms[_occurrences(data, offsets, sentinel)[1]] = PLAIN

    n_units, split_points = _find_split_points(data, offsets, draws)
    boundaries = np.column_stack([offsets[:-1], split_points, offsets[1:]])
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    char_counts = np.diff(boundaries - np.searchsorted(continuation_bytes, boundaries))
    output = encode_fim(data, np.diff(boundaries), forms, sentinels)
    restored = (
        decode_fim(output, forms, sentinels)
        if round_trip
        else pa.nulls(len(forms), pa.binary())
    )
    fields = (
        n_units,
        forms,
        char_counts[:, PREFIX],
        char_counts[:, MIDDLE],
        output,
        restored,
    )
    return pa.StructArray.from_arrays(
        fields, [field.split()[0] for field in _RESULT_SCHEMA.split(",")]
    )


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit count and the sorted byte offsets of its two split points."""
    words = WordSpans(data, offsets, is_non_whitespace(data))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[words.starts + words.lengths] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.searchsorted(boundaries, offsets)
    n_units = np.diff(start_indices)
    return (
        n_units,
        boundaries[start_indices[:-1, None] + np.sort(draws % (n_units[:, None] + 1))],
    )


def _destination_indices(sizes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each byte's destination index, given consecutive parts' sizes and target offsets."""
    sources = lengths_to_offsets(sizes.ravel())
    deltas = np.zeros(sources[-1] + 1, np.int64)
    # An empty part shares its offset with the next part, so their deltas must accumulate.
    np.add.at(deltas, sources[:-1], np.diff(targets.ravel() - sources[:-1], prepend=0))
    shifts = np.cumsum(deltas[:-1])
    return shifts + np.arange(len(shifts))


def _occurrences(
    data: np.ndarray, offsets: np.ndarray, needle: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and text index of each ``needle`` match within a single text."""
    positions = np.flatnonzero(data[: max(0, len(data) - len(needle) + 1)] == needle[0])
    for i, byte in enumerate(needle[1:], 1):
        positions = positions[data[positions + i] == byte]
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + len(needle) <= offsets[text_indices + 1]
    return positions[in_bounds], text_indices[in_bounds]
