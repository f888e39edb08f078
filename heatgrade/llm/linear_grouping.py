"""Near-optimal bin packing of pieces into sequences using linear grouping.

Large pieces are sorted by length, split into equal-sized groups and rounded up to the maximum
length in their group. The configuration LP is solved for these few sizes, actual pieces are
assigned to the slots, and small pieces fill the remaining space by best fit (Fernandez de la Vega
and Lueker, "Bin packing can be solved within 1 + epsilon in linear time", 1981).

Planning uses only the length histogram, so the plan size depends on the capacity rather than the
corpus size. Each piece is then mapped to a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrade.llm.configurations import solve_configuration_lp
from heatgrade.llm.corpus import require
from heatgrade.operators.ordering import with_row_number_materialized
from heatgrade.sources.scratch import materialize

NUM_GROUPS = 256

# A piece is small if its length is at most this fraction of the sequence capacity.
SMALL_PIECE_FRACTION = 1 / 4


class Layout(NamedTuple):
    """A layout shared by `sequences` sequences: (length, count) `contents` and free `room`."""

    room: int
    contents: tuple[tuple[int, int], ...]
    sequences: int


def fit_pieces(
    pieces_df: DataFrame,
    capacity: int,
    num_groups: int = NUM_GROUPS,
    small_fraction: float = SMALL_PIECE_FRACTION,
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`, both zero-based and without gaps.

    `pieces_df` must have `doc_id`, `start` and `length`; other columns are preserved. Pieces are
    never split. Pieces of equal length are assigned in `doc_id`, `start` order, nulls last, and
    duplicate rows each get their own slot. Empty input returns an empty DataFrame. Raises if any
    length is null or outside 1 to `capacity`.
    """
    require(
        num_groups >= 1 and 0 <= small_fraction < 1,
        "groups must be positive and small_share below 1",
    )
    pieces_df = pieces_df.drop("sequence_id", "offset")
    materialized_df = materialize(
        pieces_df.select("length", "doc_id", "start", F.struct("*").alias("whole"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    require(None not in histogram, f"every piece must have a length of 1 to {capacity}")

    # The plan is small enough to broadcast: each layout exhausts a length or a configuration,
    # and has fewer than sqrt(2 * capacity) distinct lengths.
    slot_table = _build_slot_table(
        plan_layouts(histogram, capacity, num_groups, small_fraction)
    )
    return (
        with_row_number_materialized(materialized_df, ["length"], ["doc_id", "start"])
        .join(F.broadcast(pieces_df.sparkSession.createDataFrame(slot_table)), "length")
        .withColumn("seat", F.expr("row_no - 1 - seated_before"))
        .filter("seat >= 0 AND seat < abreast * sequences")
        .selectExpr(
            "whole.*",
            "first_sequence + seat DIV abreast AS sequence_id",
            "first_offset + seat % abreast * length AS offset",
        )
    )


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int = NUM_GROUPS,
    small_fraction: float = SMALL_PIECE_FRACTION,
) -> list[Layout]:
    """Return layouts that hold exactly the given number of pieces of each length.

    Pieces that fill a whole sequence are excluded from grouping. LP frequencies are rounded down,
    and the few large pieces left unassigned as a result are packed before the small ones.
    """
    max_small_length = small_fraction * capacity
    large_counts = {
        length: count
        for length, count in histogram.items()
        if max_small_length < length < capacity
    }
    unassigned = _UnassignedPieces(large_counts)
    layouts = [
        layout
        for slots, frequency in solve_configuration_lp(
            round_up_lengths(large_counts, num_groups), capacity
        )
        for layout in unassigned.fill(slots, int(frequency), capacity)
    ]
    return best_fit_decreasing(layouts, {**histogram, **unassigned.left}, capacity)


def round_up_lengths(histogram: Mapping[int, int], num_groups: int) -> Counter:
    """Return the histogram with each of `num_groups` equal-sized groups rounded up to its maximum."""
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = list(accumulate(histogram[length] for length in lengths))
    boundaries = sorted(
        {
            group * sum(histogram.values()) // num_groups
            for group in range(num_groups + 1)
        }
    )
    rounded = Counter()
    for start, end in pairwise(boundaries):
        rounded[lengths[bisect_right(cumulative_counts, start)]] += end - start
    return rounded


def best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add pieces longest first, each to the fullest sequence with enough space or to a new one."""
    layouts = sorted(layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, (length,))
            target = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, (), remaining)
            )
            # The chosen sequence remains the best fit for this length until it runs out of space.
            per_sequence = min(target.room // length, remaining)
            num_filled = min(target.sequences, remaining // per_sequence)
            contents = (*target.contents, (length, per_sequence))
            insort(
                layouts,
                Layout(target.room - per_sequence * length, contents, num_filled),
            )
            if target.contents and num_filled < target.sequences:
                insort(
                    layouts, target._replace(sequences=target.sequences - num_filled)
                )
            remaining -= per_sequence * num_filled
    return layouts


class _UnassignedPieces:
    """Large pieces not yet assigned to a slot; `left` maps each length to its remaining count."""

    def __init__(self, histogram: Mapping[int, int]):
        self.left = dict(histogram)
        self._lengths = sorted(length for length, count in histogram.items() if count)

    def fill(self, slots: list[int], num_sequences: int, capacity: int) -> list[Layout]:
        """Assign pieces to the slots of `num_sequences` sequences with the same configuration.

        Space left unused by rounding carries over to the next slot, which takes the longest piece
        that fits. This reclaims the space and can only shorten the pieces left for later slots.
        """
        layouts = []
        while num_sequences:
            assigned, free_space = Counter(), capacity - sum(slots)
            for slot in slots:
                free_space += slot
                if num_candidates := bisect_right(self._lengths, free_space):
                    length = self._lengths[num_candidates - 1]
                    self._take(length, 1)
                    assigned[length] += 1
                    free_space -= length
            if not assigned:
                break
            num_copies = min(
                num_sequences - 1,
                *(self.left[length] // n for length, n in assigned.items()),
            )
            for length, count in assigned.items():
                self._take(length, num_copies * count)
            layouts.append(Layout(free_space, tuple(assigned.items()), 1 + num_copies))
            num_sequences -= 1 + num_copies
        return layouts

    def _take(self, length: int, count: int) -> None:
        self.left[length] -= count
        if count and not self.left[length]:
            del self._lengths[bisect_left(self._lengths, length)]


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout entry, mapping a range of piece ranks to sequences and offsets."""
    columns = (
        "length",
        "seated_before",
        "abreast",
        "sequences",
        "first_sequence",
        "first_offset",
    )
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            values = (
                length,
                assigned_counts[length],
                per_sequence,
                layout.sequences,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(columns, values)))
            assigned_counts[length] += per_sequence * layout.sequences
            offset += per_sequence * length
        sequence_id += layout.sequences
    return pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(columns, pa.int64())))
