"""Pack pieces into training sequences using shortest-pack-first histogram packing.

Planning uses only the length histogram, so the plan size depends on the sequence capacity rather
than the corpus size (Krell et al., "Efficient sequence packing without cross-contamination", 2021).
Each piece is then mapped to a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrade.llm.corpus import require
from heatgrade.llm.tokens import ID_BYTES
from heatgrade.operators.ordering import with_row_number_materialized
from heatgrade.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


class Pattern(NamedTuple):
    """A pattern shared by `packs` packs: (length, count) `contents` totalling `used` tokens."""

    used: int
    contents: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> "Pattern":
        """Return a pattern for `num_packs` of these packs, each with one more piece of `length`."""
        contents = Counter(dict(self.contents)) + Counter([length])
        return Pattern(self.used + length, tuple(contents.items()), num_packs)


class _Placement(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences, `per_pack` in each."""

    length: int
    first_rank: int
    last_rank: int
    per_pack: int
    first_sequence: int
    first_offset: int


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`, both zero-based and without gaps.

    `pieces_df` must have `doc_id`, `start` and `length`; other columns are preserved. Pieces of
    equal length are assigned in `doc_id`, `start` order, and duplicate rows each get their own slot.
    Empty input returns an empty DataFrame. Raises if any length is null or outside 1 to `capacity`.
    """
    piece_struct = F.struct("*").alias("piece")
    pieces_df = pieces_df.drop("sequence_id", "offset")
    materialized_df = materialize(
        pieces_df.select("length", "doc_id", "start", piece_struct)
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    require(None not in histogram, f"every piece must have a length of 1 to {capacity}")

    # The plan is small enough to broadcast: each length adds at most three patterns,
    # each with fewer than sqrt(2 * capacity) distinct lengths.
    placements = [
        placement._asdict()
        for placement in _iter_placements(shortest_pack_first(histogram, capacity))
    ]
    schema = pa.schema(dict.fromkeys(_Placement._fields, pa.int64()))
    plan_df = pieces_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(placements, schema)
    )
    return (
        with_row_number_materialized(materialized_df, ["length"], ["doc_id", "start"])
        .join(F.broadcast(plan_df), "length")
        .filter("row_no BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (row_no - first_rank) DIV per_pack AS sequence_id",
            "first_offset + (row_no - first_rank) % per_pack * length AS offset",
        )
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with padded `ids`, `doc_ids` and `lengths`."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, capacity * ID_BYTES, padding).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces longest first to the shortest packs, opening new packs when they do not fit."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                num_packs = min(shortest.packs, remaining)
                heapq.heappush(patterns, shortest.extended(length, num_packs))
                if num_packs < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - num_packs)
                    )
                remaining -= num_packs
            else:
                per_pack = min(capacity // length, remaining)
                num_packs, remaining = divmod(remaining, per_pack)
                heapq.heappush(
                    patterns,
                    Pattern(per_pack * length, ((length, per_pack),), num_packs),
                )
    return sorted(patterns, reverse=True)


def _iter_placements(patterns: list[Pattern]) -> Iterator[_Placement]:
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.contents:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += per_pack * pattern.packs
            yield _Placement(
                length,
                first_rank,
                assigned_counts[length],
                per_pack,
                sequence_id,
                offset,
            )
            offset += per_pack * length
        sequence_id += pattern.packs
