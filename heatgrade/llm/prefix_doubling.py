"""Rank the suffixes of byte strings using distributed prefix doubling.

Suffixes with the same first h bytes form one bucket of the suffix array and share a rank. Sorting
the pairs (rank at p, rank at p + h) splits the buckets by their first 2h bytes (Manber and Myers,
"Suffix arrays", 1993). This repeats until no ties remain or the target depth is reached.

Two optimizations keep the tables much smaller than the text:

- A bucket's rank is its earliest position. A suffix that is unique or first in its bucket has its
  own position as its rank, so it needs no row.
- Within a repeated passage, position and rank increase together, so ranks are run-length encoded:
  each of the `length` positions from `start` has a rank equal to its position minus `shift`.

Positions are partitioned into blocks of `BLOCK_POSITIONS`. Each string must lie within one block
and end before the block does, and strings must be separated by a gap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatgrade.llm.arrays import positions
from heatgrade.llm.buffers import (
    lengths_to_offsets,
    pack_strings,
    concat_ranges,
    unpack_strings,
)
from heatgrade.llm.corpus import broadcast_if_small
from heatgrade.llm.minimizers import MAX_STRING_BYTES, iter_window_runs
from heatgrade.operators.joins import attach
from heatgrade.sources.scratch import distil, materialize

BLOCK_POSITIONS = MAX_STRING_BYTES

# The initial ranking compares this many bytes directly.
INITIAL_DEPTH = 32

# The initial ranking hash-partitions suffixes (the `pile` column). These are the target partition
# size and the skew threshold above which a partition is not loaded into a single task.
PILE_SUFFIXES = 200_000
CROWDED_PILE_SUFFIXES = 1_000_000

# Runs of rank pairs are split at multiples of this rank, bounding how many distinct runs can overlap.
_RANKS_PER_CELL = 64

_RUNS_SCHEMA = "start long, length long, shift long"


def find_tied_suffixes(
    strings_df: DataFrame, depth: int, initial_depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Return runs of positions whose first `depth` bytes also occur at an earlier position.

    `strings_df` must be materialized, with `bytes` (at least `depth` long) and `start`, the
    position of the first byte.
    """
    spark = strings_df.sparkSession
    current_depth = min(initial_depth, depth)
    ranks_df = distil(spark, lambda: _compute_initial_ranks(strings_df, current_depth))
    while current_depth < depth and not ranks_df.isEmpty():
        offset = min(current_depth, depth - current_depth)
        ranks_df = distil(
            spark,
            lambda: _rerank_pairs(materialize(_build_rank_pairs(ranks_df, offset))),
        )
        current_depth += offset
    return ranks_df


def block_index(position: str) -> Column:
    """Return the index of the block containing `position`, aliased as `block`."""
    return F.expr(f"{position} DIV {BLOCK_POSITIONS}").alias("block")


def _compute_initial_ranks(strings_df: DataFrame, depth: int) -> DataFrame:
    """Rank by the first `depth` bytes, partitioning by minimizer to co-locate equal prefixes."""
    num_partitions = (
        strings_df.agg(F.sum(F.length("bytes"))).first()[0] or 0
    ) // PILE_SUFFIXES + 1

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in iter_window_runs(batch, depth):
                sizes = runs.length + depth - 1
                substrings = pack_strings(
                    runs.data[concat_ranges(runs.place, sizes)],
                    lengths_to_offsets(sizes),
                )
                yield pa.record_batch(
                    [
                        runs.minimizer % num_partitions,
                        runs.start,
                        substrings.cast(pa.binary()),
                    ],
                    ["pile", "start", "bytes"],
                )

    def rank_partition(partition: pa.Table) -> pa.Table:
        return _rank_in_memory(
            partition["start"].to_numpy(), partition["bytes"].combine_chunks(), depth
        )

    partitioned_df = strings_df.mapInArrow(
        assign_partitions, "pile long, start long, bytes binary"
    )
    num_suffixes = F.length("bytes") - depth + 1
    partition_sizes_df = partitioned_df.groupBy("pile").agg(
        F.sum(num_suffixes).alias("suffixes")
    )
    skewed_keys_df = materialize(
        partition_sizes_df.filter(F.col("suffixes") > CROWDED_PILE_SUFFIXES)
    )
    if skewed_keys_df.isEmpty():
        return partitioned_df.groupBy("pile").applyInArrow(rank_partition, _RUNS_SCHEMA)

    skewed_keys_df = broadcast_if_small(skewed_keys_df)
    prefixes_df = (
        partitioned_df.join(skewed_keys_df, "pile", "left_semi")
        .withColumn("step", F.explode(positions(num_suffixes)))
        .selectExpr(
            "start + step AS start", f"substring(bytes, step + 1, {depth}) AS prefix"
        )
    )
    # Force a sort-merge join: Spark would size both sides from the small pre-explode input
    # and broadcast one of them.
    earliest_df = (
        prefixes_df.groupBy("prefix").agg(F.min("start").alias("rank")).hint("merge")
    )
    skewed_ranks_df = attach(prefixes_df, earliest_df, ["prefix"], "inner").filter(
        "rank < start"
    )
    return (
        partitioned_df.join(skewed_keys_df, "pile", "left_anti")
        .groupBy("pile")
        .applyInArrow(rank_partition, _RUNS_SCHEMA)
        .unionByName(
            skewed_ranks_df.selectExpr("start", "1L AS length", "start - rank AS shift")
        )
    )


def _rank_in_memory(starts: np.ndarray, strings: pa.Array, depth: int) -> pa.Table:
    data, offsets = unpack_strings(strings)
    suffix_counts = np.diff(offsets) - depth + 1
    position = concat_ranges(starts, suffix_counts)
    prefixes = sliding_window_view(data, depth)[
        concat_ranges(offsets[:-1], suffix_counts)
    ]
    encoded = pack_strings(
        prefixes.ravel(), np.arange(len(position) + 1) * depth
    ).dictionary_encode()
    bucket = encoded.indices.to_numpy()
    earliest = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(earliest, bucket, position)
    shift = position - earliest[bucket]

    run_starts = np.flatnonzero(
        np.append(True, (np.diff(position) != 1) | (np.diff(shift) != 0))
    )
    run_lengths = np.diff(run_starts, append=len(position))
    runs = pa.table(
        {
            "start": position[run_starts],
            "length": run_lengths,
            "shift": shift[run_starts],
        }
    )
    return runs.filter(shift[run_starts] > 0)


def _build_rank_pairs(ranks_df: DataFrame, offset: int) -> DataFrame:
    """Return runs with constant `shift` and `next_shift`, the shift `offset` positions ahead.

    Uses a sweep line: each run adds its shift at its start and subtracts it at its end, so the
    deltas between adjacent runs with the same shift cancel out.
    """

    def make_event(at: Column, **deltas: Column) -> Column:
        return F.struct(
            at.alias("at"), *(delta.alias(name) for name, delta in deltas.items())
        )

    start, shift, at, delta = map(F.col, ("start", "shift", "at", "rise"))
    zero = F.lit(0).cast("long")
    boundary_events = F.array(
        make_event(start, rise=shift), make_event(start + F.col("length"), rise=-shift)
    )
    paired_events = F.array(
        make_event(at, own=delta, next=zero),
        make_event(at - offset, own=zero, next=delta),
    )
    block_window = Window.partitionBy("block").orderBy("at")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranks_df.select("*", block_index("start"))
        .repartition("block")
        .select("block", F.inline(boundary_events))
        .groupBy("block", "at")
        .agg(F.sum(delta).alias("rise"))
        .filter(delta != 0)
        .select("block", F.inline(paired_events))
        .select(
            at.alias("start"),
            (F.lead(at).over(block_window) - at).alias("length"),
            F.sum("own").over(cumulative_window).alias("shift"),
            F.sum("next").over(cumulative_window).alias("next_shift"),
        )
        .filter("length > 0 AND (shift > 0 OR next_shift > 0)")
    )


def _rerank_pairs(pairs_df: DataFrame) -> DataFrame:
    """Sort the rank pairs and rank each position by the earliest position with the same pair."""
    # If both halves have the same shift, it already points to the pair's earliest occurrence.
    resolved_df = pairs_df.filter("shift = next_shift").drop("next_shift")
    unresolved_df = (
        pairs_df.filter("shift != next_shift")
        .selectExpr(
            "shift", "shift - next_shift AS drift", "start - shift AS rank", "length"
        )
        .withColumn(
            "cell", F.explode(F.sequence(_cell("rank"), _cell("rank + length - 1")))
        )
        .select(
            "shift",
            "drift",
            "cell",
            F.greatest("rank", F.col("cell") * _RANKS_PER_CELL).alias("low"),
            F.least(
                F.expr("rank + length"), (F.col("cell") + 1) * _RANKS_PER_CELL
            ).alias("high"),
        )
    )
    # The first ranks span [`low`, `high`), and `drift` determines the second rank of each pair.
    join_keys = ["drift", "cell", "low", "high"]
    min_shifts_df = _compute_min_shifts(
        unresolved_df.groupBy(*join_keys).agg(F.min("shift").alias("shift"))
    )
    return (
        attach(unresolved_df, min_shifts_df, join_keys, "inner")
        .filter("least_shift < shift")
        .selectExpr("rank + shift AS start", "length", "shift - least_shift AS shift")
        .unionByName(resolved_df)
    )


def _cell(rank: str) -> Column:
    return F.shiftright(F.expr(rank), _RANKS_PER_CELL.bit_length() - 1)


def _compute_min_shifts(distinct_runs_df: DataFrame) -> DataFrame:
    """Split distinct runs of pairs into (`rank`, `length`) segments with their minimum shift.

    A run that is the only one in its cell is not split. The others are exploded into individual
    pairs and sorted, then consecutive pairs with the same minimum shift are merged again.
    """
    cell_keys = ["drift", "cell"]
    is_only_run = F.count("*").over(Window.partitionBy(*cell_keys)) == 1
    segment_keys = [*cell_keys, "low", "high", "least_shift"]
    segment_id = F.col("rank") - F.row_number().over(
        Window.partitionBy(*segment_keys).orderBy("rank")
    )
    return (
        distinct_runs_df.withColumn(
            "length", F.when(is_only_run, F.expr("high - low")).otherwise(1)
        )
        .withColumn("rank", F.explode(F.sequence("low", F.expr("high - length"))))
        .withColumn(
            "least_shift", F.min("shift").over(Window.partitionBy(*cell_keys, "rank"))
        )
        .withColumn("part", segment_id)
        .groupBy(*segment_keys, "part")
        .agg(F.min("rank").alias("rank"), F.sum("length").alias("length"))
    )
