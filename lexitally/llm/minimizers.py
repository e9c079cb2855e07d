"""Minimizers: fingerprints shared by identical text windows and by most adjacent windows.

A window's minimizer is the smallest hash of its substrings of a fixed shorter length (Schleimer,
Wilkerson and Aiken, 2003). Consecutive windows usually share a minimizer, so a *run* of them can be
shuffled as a single row to the partition that holds all of their candidate matches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lexitally.llm.arrays import get_or_create_per_worker
from lexitally.llm.frames import group_starts

CHUNK_WINDOWS = 1 << 15
MAX_WINDOW = 1 << 16

_POSITION_MASK = np.uint64((1 << 17) - 1)
_HASH_BASE = 0x9E3779B97F4A7C15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with the same minimizer.

    Attributes:
        text: The index of the text that contains each run.
        start: The offset of the run's first window in the concatenated texts.
        count: The number of windows in the run.
        minimizer: The hash shared by the run's windows.
        places: The number of distinct positions at which that hash was selected.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    minimizer: np.ndarray
    places: np.ndarray


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, core: int
) -> MinimizerRuns:
    """Group windows into minimizer runs, skipping windows that cross a text boundary.

    Args:
        window_size: The window length in bytes, at most ``MAX_WINDOW``.
        core: The length in bytes of the hashed substrings (k-grams), at most ``window_size``.
    """
    runs = [np.zeros((len(MinimizerRuns._fields), 0), np.int64)]
    for chunk_start, hashes, minima in _iter_chunk_minimizers(data, window_size, core):
        is_start = group_starts(minima)
        text_starts = offsets[
            slice(*np.searchsorted(offsets, [chunk_start, chunk_start + len(minima)]))
        ]
        is_start[text_starts - chunk_start] = True
        starts = np.flatnonzero(is_start)
        minimizers = hashes[minima[starts] & _POSITION_MASK].view(np.int64)
        starts += chunk_start
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        stops = np.append(starts[1:], chunk_start + len(minima))
        stops = np.minimum(stops, offsets[text_ids + 1] - window_size + 1)
        in_bounds = stops > starts
        text_ids, starts, stops, minimizers = np.stack(
            [text_ids, starts, stops, minimizers]
        )[:, in_bounds]

        run_heads = np.flatnonzero(group_starts(text_ids, minimizers))
        n_positions = np.diff(run_heads, append=len(text_ids))
        counts = stops[run_heads + n_positions - 1] - starts[run_heads]
        runs.append(
            np.stack(
                [
                    text_ids[run_heads],
                    starts[run_heads],
                    counts,
                    minimizers[run_heads],
                    n_positions,
                ]
            )
        )
    return MinimizerRuns(*np.concatenate(runs, axis=1))


def _iter_chunk_minimizers(
    data: np.ndarray, window_size: int, core: int
) -> Iterator[tuple]:
    """Yield each chunk's offset, rolling hashes and window minima (position in the low bits)."""
    powers, inverses, positions = get_or_create_per_worker(
        "rolling hash", _HASH_BASE, _rolling_hash_tables
    )
    for chunk_start in range(0, len(data) - window_size + 1, CHUNK_WINDOWS):
        chunk = data[chunk_start : chunk_start + CHUNK_WINDOWS + window_size - 1]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = prefix_sums[core:] - prefix_sums[:-core]
        hashes *= inverses[: len(hashes)]
        minima = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        width = 1
        while step := min(width, window_size - core + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        yield chunk_start, hashes, minima


def _rolling_hash_tables() -> tuple[np.ndarray, ...]:
    size = int(_POSITION_MASK) + 1
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    powers, inverses = (np.cumprod(np.full(size, base, np.uint64)) for base in bases)
    return powers * np.uint64(_HASH_BASE), inverses, np.arange(size, dtype=np.uint64)
