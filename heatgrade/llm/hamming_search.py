"""Exact nearest-neighbour search over 64-bit codes, using incremental multi-index hashing.

A code is split into m segments, each indexed separately. Two codes that differ in at most
m * r + j bits differ in at most r bits in one of the segments 0 to j, or at most r - 1 in another.
Each pass therefore increases the probe radius by one bit and verifies the full distance of every
candidate, and a query is complete once the search covers its kth distance (Norouzi, Punjani and
Fleet, "Fast exact search in Hamming space with multi-index hashing", 2014).

Bits that are constant across all items add a fixed offset to a query's distances, so segments use
only the varying bits. Buckets that are still skewed are salted to spread them over several tasks.
"""

import math
import re
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatgrade.llm.arrays import literal_array, positions
from heatgrade.llm.corpus import require
from heatgrade.operators.joins import attach, union_all
from heatgrade.operators.ordering import HARMLESS_GROUP_ROWS, top_n_per_group
from heatgrade.sources.scratch import distil, materialize

CODE_BITS = 64

# Keeps the array of bit-flip masks for one pass under a million elements.
_MAX_SEGMENT_BITS = 22
_MAX_SEGMENTS = 16

# Skewed buckets are split into parts of this fraction of all items, so few per segment are split.
_PART_SHARE = 1e-4
_BUCKET_KEY = ["segment", "bucket"]


def sign_code(vector: Column) -> Column:
    """Return a code with bit i set if coordinate i is positive, or null for a null vector.

    Longer vectors are first reduced to 64 dimensions by summing coordinates i, i + 64 and so on.
    Missing, null and NaN coordinates count as 0.
    """
    blocks = positions(F.ceil(F.size(vector) / CODE_BITS).cast("int"))

    def get_coordinate(index: Column) -> Column:
        return F.coalesce(F.nanvl(F.get(vector, index), F.lit(0.0)), F.lit(0.0))

    def append_bit(code: Column, bit: Column) -> Column:
        total = F.aggregate(
            blocks,
            F.lit(0.0),
            lambda acc, block: acc + get_coordinate(block * CODE_BITS + bit),
        )
        return F.shiftleft(code, 1).bitwiseOR((total > 0).cast("long"))

    bits_descending = F.sequence(F.lit(CODE_BITS - 1), F.lit(0))
    return F.when(
        vector.isNotNull(),
        F.aggregate(bits_descending, F.lit(0).cast("long"), append_bit),
    )


def find_nearest_codes(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` nearest items: `query_id`, 1-based `rank`, `neighbor_id`, `distance`.

    Both tables have an `id` and a long `code`. Ties go to the smaller id, and a query that is
    also an item matches itself. Rows with a null id or code are dropped, duplicate rows count
    once, and other columns are ignored. With fewer than `k` items, every query returns all of
    them. An empty table on either side yields no rows.
    """
    require(k >= 1, "k must be at least 1")
    # Of the items that share a code, only the k smallest ids can ever be among the k nearest.
    items = materialize(
        top_n_per_group(_clean_codes(items), ["code"], ["id"], k, "copy")
    )
    or_agg, and_agg = (
        F.zeroifnull(agg_func("code")) for agg_func in (F.bit_or, F.bit_and)
    )
    num_items, or_mask, and_mask = items.agg(F.count("*"), or_agg, and_agg).first()

    varying_mask = (or_mask ^ and_mask) % 2**CODE_BITS
    packed = _compact_bits(F.col("code"), varying_mask)
    distance_offset = F.bit_count(
        F.col("code").bitwiseXOR(and_mask).bitwiseAND(~(or_mask ^ and_mask))
    )
    queries = materialize(
        _clean_codes(queries)
        .select("id", packed, distance_offset)
        .toDF("query_id", "query_code", "handicap")
    )
    bounds = _segment_bounds(num_items, varying_mask.bit_count())
    items = items.select("id", packed.alias("code"))
    neighbours = distil(
        queries.sparkSession, lambda: _search(queries, items, num_items, bounds, k)
    )
    return attach(queries, neighbours, ["query_code"], "inner").selectExpr(
        "query_id", "rank", "id AS neighbor_id", "distance + handicap AS distance"
    )


def _search(
    queries: DataFrame, items: DataFrame, size: int, bounds: list[int], k: int
) -> DataFrame:
    """Return the ranked nearest items for each distinct `query_code`."""
    index = items.select("id", "code", _explode_segments("code", bounds)).drop("width")
    num_parts = F.ceil(
        F.count("*") / max(size * _PART_SHARE, HARMLESS_GROUP_ROWS)
    ).alias("parts")
    skewed_buckets = F.broadcast(
        materialize(index.groupBy(*_BUCKET_KEY).agg(num_parts).filter("parts > 1"))
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("id"), "parts")).alias("part")
    index = index.join(skewed_buckets, _BUCKET_KEY, "left").select(*index.columns, salt)

    # A query's `reach` is the largest distance in its current top k. Until k items are found, it
    # comes from a sentinel row with a null id and a distance greater than any real one.
    sentinel_columns = dict.fromkeys(["distance", "reach"], F.lit(bounds[-1] + 1))
    pending = (
        queries.select("query_code")
        .distinct()
        .withColumns(sentinel_columns | {"rank": F.lit(1)})
    )
    completed = []
    for radius in count():
        matches = _verified(
            pending.filter("rank = 1"), index, skewed_buckets, bounds, radius
        )
        top_k = materialize(
            top_n_per_group(
                union_all([matches, pending]),
                ["query_code"],
                ["distance", "id"],
                k,
                "rank",
            ).withColumn(
                "reach", F.max("distance").over(Window.partitionBy("query_code"))
            )
        )
        is_complete = F.col("reach") < (len(bounds) - 1) * (radius + 1)
        completed.append(top_k.filter(is_complete & F.isnotnull("id")))
        pending = top_k.filter(~is_complete)
        if pending.isEmpty():
            return union_all(completed)


def _clean_codes(codes: DataFrame) -> DataFrame:
    return codes.select("id", F.col("code").cast("long")).dropna().distinct()


def _compact_bits(code: Column, kept: int) -> Column:
    """Pack the bits of `code` selected by the bitmask `kept` into the low-order bits."""
    packed = F.lit(0).cast("long")
    for run in re.finditer("1{1,32}", f"{kept:0{CODE_BITS}b}"):
        bits = _extract_bits(code, CODE_BITS - run.end(), CODE_BITS - run.start())
        packed = F.shiftleft(packed, len(run[0])).bitwiseOR(bits)
    return packed


def _segment_bounds(num_items: int, num_bits: int) -> list[int]:
    """Return segment boundaries. At widths above log2(num_items) bits, most probes would miss."""
    ideal_segments = math.ceil(
        num_bits / min(math.log2(max(num_items, 2)), _MAX_SEGMENT_BITS)
    )
    num_segments = min(max(ideal_segments, 2), _MAX_SEGMENTS)
    return [num_bits * segment // num_segments for segment in range(num_segments + 1)]


def _extract_bits(code: Column, start: int, end: int) -> Column:
    return F.shiftrightunsigned(code, start).bitwiseAND((1 << (end - start)) - 1)


def _explode_segments(code_col: str, bounds: list[int]) -> Column:
    """Explode a code into one row per `segment`, with its `width` and its bits as `bucket`."""
    structs = (
        F.struct(
            F.lit(segment).alias("segment"),
            F.lit(end - start).alias("width"),
            _extract_bits(F.col(code_col), start, end).alias("bucket"),
        )
        for segment, (start, end) in enumerate(pairwise(bounds))
    )
    return F.inline(F.array(*structs))


def _verified(
    searching: DataFrame,
    index: DataFrame,
    split: DataFrame,
    bounds: list[int],
    radius: int,
) -> DataFrame:
    """Return the items within a query's `reach` that are first found by probing at `radius`.

    Probes are numbered num_segments * radius + segment. An item is emitted only by the
    lowest-numbered probe that matches it, and that number never exceeds its distance.
    """
    num_segments = len(bounds) - 1
    max_width = max(end - start for start, end in pairwise(bounds))
    flip_masks = np.flatnonzero(
        np.bitwise_count(np.arange(1 << max_width)) == radius
    ).tolist()
    num_partitions = int(
        searching.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probe_number = num_segments * radius + F.col("segment")
    probes = (
        searching.repartition(num_partitions, "query_code")
        .select("query_code", "reach", _explode_segments("query_code", bounds))
        .filter(probe_number <= F.col("reach"))
        .withColumn("flip", F.explode(literal_array(flip_masks, "int")))
        .filter("shiftright(flip, width) = 0")
        .selectExpr("query_code", "reach", "segment", "bucket ^ flip AS bucket")
        .join(split, _BUCKET_KEY, "left")
        .withColumn("part", F.explode(positions(F.coalesce("parts", F.lit(1)))))
    )
    diff_bits = F.col("query_code").bitwiseXOR(F.col("code"))
    first_probe = F.least(
        *(
            num_segments * F.bit_count(_extract_bits(diff_bits, start, end)) + segment
            for segment, (start, end) in enumerate(pairwise(bounds))
        )
    )
    # Without the hint, Spark would estimate the probes' size before the explode and broadcast them.
    return (
        probes.join(index.hint("shuffle_hash"), [*_BUCKET_KEY, "part"])
        .withColumn("distance", F.bit_count(diff_bits))
        .filter((F.col("distance") <= F.col("reach")) & (first_probe == probe_number))
        .select("query_code", "id", "distance")
    )
