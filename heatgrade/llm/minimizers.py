"""Grouping the windows of byte strings by their minimizers, inside a task.

The minimizer of a window is that short substring of it which has the lowest hash (Roberts and
others, "Reducing storage requirements for biological sequence comparison", 2004). Equal windows
have equal minimizers, and neighbouring windows mostly share theirs, so one row can stand for many.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from heatgrade.llm.buffers import unpack_strings

# No string is longer. Working on about this much at once also keeps the arrays in the CPU's cache.
MAX_STRING_BYTES = 1 << 16

_POSITION_MASK = np.uint64(2 * MAX_STRING_BYTES - 1)
_ODD_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


class WindowRuns(NamedTuple):
    """Runs of `length` consecutive windows that have the same `minimizer`.

    A run begins at the position `start`, which is `place` in `data`. It `recurs` if its windows
    do not all have their minimizer at the same position.
    """

    data: np.ndarray
    place: np.ndarray
    start: np.ndarray
    length: np.ndarray
    minimizer: np.ndarray
    recurs: np.ndarray


def iter_window_runs(strings: pa.RecordBatch, width: int) -> Iterator[WindowRuns]:
    """All windows of `width` bytes, a few strings at a time; minimizers are a third as wide.

    Each string has its `bytes`, at least `width` of them, and the position `start` of the first.
    """
    data, bounds = unpack_strings(strings["bytes"])
    starts = strings["start"].to_numpy()
    edges = np.searchsorted(bounds, np.arange(0, len(data), MAX_STRING_BYTES))
    for low, high in pairwise(np.union1d(edges, [len(strings)])):
        part = data[bounds[low] : bounds[high]]
        yield _build_window_runs(
            part, bounds[low : high + 1] - bounds[low], starts[low:high], width
        )


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive symbols, along the first axis."""
    return _sliding_window_reduce(symbols.astype(np.uint64), width, _mix_hashes)


def _build_window_runs(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, width: int
) -> WindowRuns:
    gram = width // 3 + 1
    hashes = hash_ngrams(data, gram)
    tagged = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchor = (
        _sliding_window_reduce(tagged, width - gram + 1, np.minimum) & _POSITION_MASK
    ).view(np.int64)
    minimizer = hashes.view(np.int64)[anchor]

    is_cut = np.ones(len(anchor) + 1, bool)
    is_cut[1:-1] = minimizer[1:] != minimizer[:-1]
    is_cut[bounds[:-1]] = is_cut[bounds[1:] - width + 1] = True
    cuts = np.flatnonzero(is_cut)
    string = np.searchsorted(bounds, cuts[:-1], side="right") - 1
    within_one = cuts[:-1] + width <= bounds[string + 1]
    first = cuts[:-1][within_one]
    end = cuts[1:][within_one]
    string = string[within_one]
    return WindowRuns(
        data,
        place=first,
        start=starts[string] + first - bounds[string],
        length=end - first,
        minimizer=minimizer[first],
        recurs=anchor[first] != anchor[end - 1],
    )


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine every `width` consecutive values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _ODD_MULTIPLIERS[0] + right) * _ODD_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(29))
