"""Skew-resistant window operators that split large groups across tasks.

A plain window sends each group to a single task, and one plant, login or defect can hold a third
of all rows. Here, rows are range-partitioned by group and sort key into slices of roughly equal
size. Each slice is processed independently, then adjusted for the preceding slices using a small
table of per-slice totals.

`order_by` should be unique within a group, because tied rows cannot be split across slices.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from heatgrade.functions.collation import CODE_POINT, Alphabet, collation_sort_keys
from heatgrade.functions.predicates import all_not_null
from heatgrade.operators.joins import attach, union_all
from heatgrade.session import get_shuffle_partitions
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import FORMAT_OPTIONS

SortOrder = Sequence[str | Column]

# Lower and upper bounds on the group size that triggers splitting, regardless of table size.
HARMLESS_GROUP_ROWS = 5_000
MAX_UNSPLIT_GROUP_ROWS = 5_000_000

_BUCKETS_PER_PARTITION = 32

# Sample size for estimating slice boundaries: keys per slice, and an approximate overall cap.
_SAMPLED_KEYS_PER_SLICE = 200
_MAX_SAMPLED_KEYS = 1_000_000


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    alphabet: Alphabet = CODE_POINT,
) -> DataFrame:
    """Add a 1-based `row_no` within each group, sorted by `order_by` ascending with nulls last.

    `df` is computed once. Range partitioning would otherwise recompute it to sample boundaries.
    """
    return with_row_number_materialized(materialize(df), group_cols, order_by, alphabet)


def with_row_number_materialized(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    alphabet: Alphabet = CODE_POINT,
) -> DataFrame:
    """Like `with_row_number`, for a materialized `df`. Non-key columns are read and shuffled once.

    Slice boundaries and sizes are computed from the key columns. Only a slice's first group can
    have rows in earlier slices, so there are fewer offsets than slices, and they are broadcast.
    """
    sort_keys = collation_sort_keys(df, order_by, alphabet)

    def row_number_within(partition_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.asc_nulls_last, sort_keys)
        )
        return F.row_number().over(window).cast("long")

    row_count = df.count()
    if row_count <= HARMLESS_GROUP_ROWS:
        return df.withColumn("row_no", row_number_within(group_cols))

    slice_group_cols = ["_slice", *group_cols]
    num_slices = min(
        get_shuffle_partitions(df.sparkSession),
        row_count // max(HARMLESS_GROUP_ROWS, 1) + 1,
    )
    sliced_df = _with_slice_id(
        df, [*map(F.col, group_cols), *sort_keys], row_count, num_slices
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets = (
        sliced_df.groupBy(*slice_group_cols)
        .agg(F.count("*").alias("_rows"))
        .select(
            *slice_group_cols,
            (F.sum("_rows").over(offset_window) - F.col("_rows")).alias("_offset"),
        )
        .filter("_offset > 0")
    )
    numbered_df = sliced_df.repartitionById(num_slices, "_slice").withColumn(
        "_place", row_number_within(slice_group_cols)
    )
    joined_df = attach(numbered_df, F.broadcast(offsets), slice_group_cols)
    return joined_df.select(
        *df.columns, F.expr("_place + zeroifnull(_offset) AS row_no")
    )


def _with_slice_id(
    df: DataFrame, values: Sequence[Column], size: int, num_slices: int
) -> DataFrame:
    """Add `_slice`, the id of a roughly equal-sized range partition ordered by `values`."""
    key_fields = (field for value in values for field in (F.isnull(value), value))
    keyed_df = df.withColumn(
        "_key", F.struct(*(field.alias(f"_{i}") for i, field in enumerate(key_fields)))
    )
    fraction = min(num_slices * _SAMPLED_KEYS_PER_SLICE, _MAX_SAMPLED_KEYS, size) / size
    sample_df = (
        keyed_df.select("_key")
        .sample(fraction, 0)
        .agg(F.sort_array(F.collect_list("_key")))
    )
    sampled_keys = sample_df[0]
    stride = F.ceil(F.size(sample_df[0]) / num_slices)
    boundary_keys = F.filter(sampled_keys, lambda _, at: (at > 0) & (at % stride == 0))
    # Inline the boundaries as literals so they stay the same when a task is retried.
    (bounds_json,) = sample_df.select(
        F.to_json(boundary_keys, FORMAT_OPTIONS["json"])
    ).first()
    bounds_schema = ArrayType(keyed_df.schema["_key"].dataType)
    bounds = F.from_json(F.lit(bounds_json), bounds_schema, FORMAT_OPTIONS["json"])

    def bisect(index: Column, step: Column) -> Column:
        should_advance = F.try_element_at(bounds, index + step) <= F.col("_key")
        return F.when(should_advance, index + step).otherwise(index)

    steps = [2**power for power in range(math.ceil(math.log2(num_slices)), -1, -1)]
    return keyed_df.withColumn(
        "_slice", F.aggregate(F.lit(steps), F.lit(0), bisect)
    ).drop("_key")


def flag_first_rows(
    numbered_df: DataFrame, group_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col` to the output of `with_row_number`, true for each group's lowest `row_no`."""
    first_rows = numbered_df.groupBy(*group_cols).agg(
        F.min("row_no").alias("_first_row")
    )
    joined_df = attach(numbered_df, first_rows, group_cols)
    return joined_df.select(
        *numbered_df.columns, F.expr("row_no = _first_row").alias(flag_col)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    place: str,
) -> DataFrame:
    """Keep the first `limit` rows of each group, with their 1-based rank in the column `place`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark applies the limit
    within each input partition before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(place, row_number).filter(F.col(place) <= limit)


@dataclass(frozen=True, eq=False)
class MergeableAggregate:
    """An aggregate of `value`, with a merge function for partial results and an empty default."""

    value: str | Column
    aggregate: Callable[[str | Column], Column]
    merge: Callable[[Column, Column], Column]
    empty: int | None = None


def highest(value: str | Column) -> MergeableAggregate:
    """Build a max aggregate, null if empty. A struct led by the sort key gives the previous row."""
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: str | Column) -> MergeableAggregate:
    """Build a min aggregate, null if empty."""
    return MergeableAggregate(value, F.min, F.least)


def total(value: str | Column) -> MergeableAggregate:
    """Build a sum aggregate, 0 if empty."""
    return MergeableAggregate(value, F.sum, operator.add, empty=0)


def hash_bucket(df: DataFrame, group_cols: Sequence[str]) -> Column:
    """Return the hash bucket of each row's group, with a few dozen per shuffle partition."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return F.pmod(F.hash(F.lit(0), *group_cols), num_buckets)


def find_hot_buckets(df: DataFrame, group_cols: Sequence[str]) -> tuple[list[int], int]:
    """Return the `hash_bucket` ids that exceed the group size limit, along with that limit.

    The limit is a quarter of an average shuffle partition, clamped to fixed bounds. A bucket's
    count bounds the size of every group in it and needs almost no shuffle. `df` is scanned in full,
    so it should be materialized.
    """
    bucket_sizes = dict(df.groupBy(hash_bucket(df, group_cols)).count().collect())
    quarter_partition_rows = (
        sum(bucket_sizes.values()) // get_shuffle_partitions(df.sparkSession) // 4
    )
    max_group_rows = max(
        min(quarter_partition_rows, MAX_UNSPLIT_GROUP_ROWS), HARMLESS_GROUP_ROWS
    )
    return [
        bucket for bucket, size in bucket_sizes.items() if size > max_group_rows
    ], max_group_rows


def has_hot_group(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether any group might be too large for one task; see `find_hot_buckets`."""
    return bool(find_hot_buckets(df, group_cols)[0])


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate over the group's preceding rows, excluding the current row.

    Slicing costs a second shuffle, so it is used only when a hot group is detected.
    """
    df = materialize(df)
    if not has_hot_group(df, group_cols):
        return df.select(
            "*",
            *_window_aggregates(
                aggregates, Window.partitionBy(*group_cols).orderBy(*order_by), -1
            ),
        )

    slice_group_cols = ["_slice", *group_cols]
    slice_window = Window.partitionBy(*slice_group_cols).orderBy(*order_by)
    subtotal = F.when(
        F.lead("_slice").over(slice_window).isNull(),
        F.struct(*_window_aggregates(aggregates, slice_window, 0)),
    )
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        # Otherwise the window would hash-partition the slices and put several into one task.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .select(
            "*",
            *_window_aggregates(aggregates, slice_window, -1),
            subtotal.alias("_total"),
        )
    )
    carryover_df = F.broadcast(
        _compute_slice_carryover(sliced_df, group_cols, aggregates)
    )
    merged_cols = (
        agg.merge(F.col(name), F.coalesce(f"_carry.{name}", F.lit(agg.empty))).alias(
            name
        )
        for name, agg in aggregates.items()
    )
    return attach(sliced_df, carryover_df, slice_group_cols).select(
        *df.columns, *merged_cols
    )


def _window_aggregates(
    aggregates: dict[str, MergeableAggregate], window: WindowSpec, frame_end: int
) -> list[Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return [
        F.coalesce(agg.aggregate(agg.value).over(frame), F.lit(agg.empty)).alias(name)
        for name, agg in aggregates.items()
    ]


def _compute_slice_carryover(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    """Compute each group's aggregates over preceding slices, in at most two rows per slice.

    Only the first and last groups of a slice can cross a slice boundary.
    """
    subtotal = F.struct(*group_cols, "_total")
    subtotal_aggregates = {
        name: replace(agg, value=f"_total.{name}") for name, agg in aggregates.items()
    }
    carryover = F.struct(
        *_window_aggregates(
            subtotal_aggregates, Window.partitionBy(*group_cols).orderBy("_slice"), -1
        )
    )
    return (
        sliced_df.filter(all_not_null("_total"))
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("_edges")
        )
        .select("_slice", F.inline("_edges"))
        .select("_slice", *group_cols, carryover.alias("_carry"))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    inclusive: bool,
    looking_ahead: bool = False,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add to each probe row the `aggregates` of earlier events, or later ones if `looking_ahead`.

    Both sides must have the join `keys` and the time column `at`. `inclusive` also counts events
    with the same timestamp. A null key or time matches nothing. The two sides are unioned and
    sorted, so the cost grows with the sum of their sizes rather than the product.
    """
    aggregate_inputs = {
        f"_offered_{name}": agg.value for name, agg in aggregates.items()
    }
    valid_events = events.filter(all_not_null(*keys, at)).select(
        *keys, at, *aggregate_inputs.values()
    )
    sides = [probes, valid_events.toDF(*keys, at, *aggregate_inputs)]
    combined_df = union_all(
        side.withColumn("_is_probe", F.lit(side is probes)) for side in sides
    ).withColumn("_tie", F.hash("*"))
    time_order = F.desc_nulls_first(at) if looking_ahead else F.asc_nulls_first(at)
    side_order = F.asc("_is_probe") if inclusive else F.desc("_is_probe")
    aggregates = {
        name: replace(agg, value=f"_offered_{name}") for name, agg in aggregates.items()
    }
    aggregated_df = with_running_aggregates(
        combined_df, keys, [time_order, side_order, "_tie"], **aggregates
    )
    return aggregated_df.filter("_is_probe").select(*probes.columns, *aggregates)


def as_of_join_max(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    value: str,
    inclusive: bool,
) -> DataFrame:
    """Add to each probe row the maximum `value` of earlier matching events; see `as_of_join`."""
    return as_of_join(
        probes, events, keys, at=at, inclusive=inclusive, **{value: highest(value)}
    )
