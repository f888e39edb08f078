"""Range-partition rows into sorted shards of nearly equal byte size using histogram sort.

Rows are not shuffled during the boundary search. Each pass counts the exact bytes between
candidate keys across all partitions, and refines the histogram only where a boundary is still too
far from its target. The rows are then shuffled once (Kale and Krishnan, "A comparison based
parallel sorting algorithm", 1993).

The same search splits each shard into slices, so that no task has to sort a whole shard.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatgrade.llm.arrays import literal_array
from heatgrade.llm.corpus import require, text_or_empty
from heatgrade.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
TOLERANCE = 0.002

# Each refinement pass splits a key range into up to 2 ** _PROBE_BITS bins.
_PROBE_BITS = 7
_ID_BITS = 24


class Splitter(NamedTuple):
    """The lowest key of a partition, with the exact byte and row counts that sort before it."""

    key: int
    bytes_below: int
    rows_below: int


class _HistogramBin(NamedTuple):
    lowest: int
    highest: int
    bytes: int
    rows: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Assign documents to shards in a deterministic pseudorandom order; see `shard_rows`.

    A document's size is its UTF-8 byte length (0 if null) plus `ROW_OVERHEAD_BYTES`. Identical
    texts form a group, which is split by id only if it is too large to keep together. A text is
    never split, regardless of length, and empty input gives empty output.
    """
    text_hash = F.shiftleft(F.xxhash64(text_or_empty()), _ID_BITS)
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS))
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    key = text_hash.bitwiseOR(id_hash)
    return shard_rows(
        docs, key, size, num_shards, tolerance, ties=["doc_id"], member_bits=_ID_BITS
    )


def shard_rows(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    tolerance: float = TOLERANCE,
    ties: Sequence[str] = (),
    member_bits: int = 0,
) -> DataFrame:
    """Add or replace `sort_key`, `size`, `shard` and `slot`, the row's 0-based index in its shard.

    Shards are contiguous ranges of the integer `key`; a null key or size is treated as 0. Each
    boundary is within `tolerance` (a fraction of the shard size) of its ideal position, or as close
    as key skew allows. Rows with equal keys, such as duplicates, go to the same shard and get
    distinct slots, ordered by size and then by the tie-breaker columns `ties`. A shard may be empty
    if the rows of a single key exceed the shard size.

    Keys that differ only in their lowest `member_bits` form a group. A group no larger than the
    largest row is never split, since it causes no more imbalance than that row can.
    """
    require(num_shards >= 1, "there must be at least one shard")
    columns = {"sort_key": key, "size": size}
    keyed_df = df.withColumns(
        {
            name: F.coalesce(value.cast("long"), F.lit(0))
            for name, value in columns.items()
        }
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices_per_shard = math.ceil(shuffle_partitions / num_shards)
    num_slices = num_shards * slices_per_shard
    key_sizes = materialize(keyed_df.select("sort_key", "size"))
    splitters = find_splitters(
        key_sizes, num_slices, tolerance * slices_per_shard, member_bits
    )

    rows_below = literal_array(
        [0, *(splitter.rows_below for splitter in splitters)], "long"
    )
    # The `shard` column holds the slice id until the last step.
    slice_id = F.col("shard")
    first_slice_id = slice_id - slice_id % slices_per_shard
    rank = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy("sort_key", "size", *ties)
        )
        - 1
    )
    return (
        _with_partition_id(keyed_df, [splitter.key for splitter in splitters], "shard")
        .repartitionById(num_slices, "shard")
        .withColumn("slot", rows_below[slice_id] - rows_below[first_slice_id] + rank)
        .withColumn("shard", (first_slice_id / slices_per_shard).cast("int"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard` to the new directory `path`; files sort by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def find_splitters(
    key_sizes: DataFrame, num_partitions: int, tolerance: float, member_bits: int = 0
) -> list[Splitter]:
    """Find the lower bounds of partitions 1, 2, ... in a materialized `sort_key`, `size` table.

    `tolerance` is a fraction of one partition's size. Trailing empty partitions have no splitter.
    """
    *totals, max_row_size = key_sizes.agg(*_bin_aggregates(), F.max("size")).first()
    root_bin = _HistogramBin(*totals)
    if not root_bin.bytes:
        return []
    targets = [root_bin.bytes * i / num_partitions for i in range(1, num_partitions)]
    max_error = tolerance * root_bin.bytes / num_partitions

    def is_small_group(b: _HistogramBin) -> bool:
        return (b.lowest ^ b.highest) >> member_bits == 0 and b.bytes <= max_row_size

    bins, unsplittable_bins, candidates = [root_bin], set(), key_sizes
    shift = max((root_bin.highest - root_bin.lowest).bit_length(), member_bits + 1)
    while True:
        bytes_below = [0, *accumulate(b.bytes for b in bins)]
        split_indices = [_find_nearest_index(bytes_below, target) for target in targets]
        unresolved_bins = {
            bins[bisect_right(bytes_below, target) - 1]
            for index, target in zip(split_indices, targets)
            if abs(bytes_below[index] - target) > max_error
        }
        if shift >= member_bits:
            unsplittable_bins.update(filter(is_small_group, unresolved_bins))
        bins_to_refine = {
            b for b in unresolved_bins - unsplittable_bins if b.lowest < b.highest
        }
        if not bins_to_refine:
            break
        if bins_to_refine != {root_bin}:
            prefixes = {b.lowest >> shift for b in bins_to_refine}
            candidates = key_sizes.filter(
                F.shiftright("sort_key", shift).isin(prefixes)
            )
        # Stop at `member_bits` first, so each group's total size is known before it can be split.
        shift = max(shift - _PROBE_BITS, member_bits if shift > member_bits else 0)
        bins = sorted(
            [*(set(bins) - bins_to_refine), *_build_histogram(candidates, shift)]
        )

    rows_below = [0, *accumulate(b.rows for b in bins)]
    return [
        Splitter(bins[index].lowest, bytes_below[index], rows_below[index])
        for index in split_indices
        if index < len(bins)
    ]


def _bin_aggregates() -> list[Column]:
    return [F.min("sort_key"), F.max("sort_key"), F.sum("size"), F.count("*")]


def _build_histogram(key_sizes: DataFrame, shift: int) -> list[_HistogramBin]:
    """Return the non-empty bins of a `sort_key` histogram with bin width 2 ** `shift`."""
    bins = key_sizes.groupBy(F.shiftright("sort_key", shift).alias("bin")).agg(
        *_bin_aggregates()
    )
    return [_HistogramBin(*row) for row in bins.drop("bin").collect()]


def _find_nearest_index(sorted_values: Sequence[int], target: float) -> int:
    upper = bisect_right(sorted_values, target)
    return min(upper - 1, upper, key=lambda index: abs(sorted_values[index] - target))


def _with_partition_id(
    df: DataFrame, boundaries: Sequence[int], col_name: str
) -> DataFrame:
    """Add `col_name`, the number of `boundaries` at or below `sort_key`, using binary search."""
    boundary_array = literal_array(boundaries, "long")
    df = df.withColumn(col_name, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_id = F.col(col_name) + (1 << bit)
        should_advance = F.get(boundary_array, candidate_id - 1) <= F.col("sort_key")
        df = df.withColumn(
            col_name, F.when(should_advance, candidate_id).otherwise(F.col(col_name))
        )
    return df
