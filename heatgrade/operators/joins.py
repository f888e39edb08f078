"""Join and union helpers that stay balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import epoch_seconds, seconds_between

# Time is binned at several widths: 1 minute, 16 minutes, about 4 hours, 3 days, ...
_MIN_BIN_SECONDS = 60
_BIN_GROWTH_FACTOR = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `rows` to a `summary` that has one row per group.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle, which an aggregate on the same keys does not. The null-safe comparison hashes
    the keys differently, so the summary gets its own shuffle and hot groups can be split. It also
    keeps later aggregates from reusing the join's partitioning, which would prevent the split too.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def range_join(
    points: DataFrame, intervals: DataFrame, key: str, *, at: str, start: str, end: str
) -> DataFrame:
    """Join each point to the intervals with the same `key` where `start <= at < end`.

    Joining on the key alone would produce a cross product of a hot key's points and intervals.
    Instead, each interval is assigned to the few time bins it overlaps, at a bin width suited to
    its duration, and each point probes one bin per width in use. Intervals may be of any length.
    """
    intervals = intervals.filter(
        all_not_null(key) & (F.col(end) > F.col(start))
    ).withColumn("_width", _bin_width(seconds_between(start, end)))
    binned_intervals = intervals.withColumn(
        "_cell", F.explode(F.sequence(_cell(start), _cell(end)))
    )
    bin_widths = intervals.agg(F.collect_set("_width")).scalar()
    binned_points = (
        points.filter(all_not_null(key, at))
        .withColumn("_widths", bin_widths)
        .withColumn("_width", F.explode("_widths"))
        .withColumn("_cell", _cell(at))
    )
    return (
        binned_points.join(binned_intervals, [key, "_width", "_cell"])
        .filter((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end)))
        .drop("_widths", "_width", "_cell")
    )


def _bin_width(duration: Column) -> Column:
    """Return the largest bin width in seconds that fits in `duration`, or the minimum width."""
    exponent = F.floor(
        F.log(float(_BIN_GROWTH_FACTOR), duration.cast("double") / _MIN_BIN_SECONDS)
    )
    multiplier = F.pow(float(_BIN_GROWTH_FACTOR), F.greatest(exponent, F.lit(0))).cast(
        "long"
    )
    return multiplier * _MIN_BIN_SECONDS


def _cell(time_col: str) -> Column:
    return F.floor(F.floor(epoch_seconds(time_col)).cast("long") / F.col("_width"))
