"""Exact quantiles that scale to arbitrarily large groups."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import total, with_running_aggregates


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    weight: str | None = None,
    interpolate: bool = True,
    **quantiles: float,
) -> DataFrame:
    """Return one row per group with the `size`, `mean` and quantiles of its non-null values.

    Quantile q is at zero-based position q * (size - 1) in the sorted values. A fractional position
    is linearly interpolated to a double or, if `interpolate` is false, takes the lower value.
    `weight` names an optional column of frequency weights.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. This
    instead counts each distinct value, then computes positions with a running total that is
    distributed across tasks for large groups.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    value_counts = (
        df.filter(all_not_null(value_col))
        .groupBy(*group_cols, value_col)
        .agg(frequency.alias("_times"))
    )
    ranked = with_running_aggregates(
        value_counts, group_cols, [value_col], _first_place=total("_times")
    )
    group_sizes = ranked.groupBy(*group_cols).agg(F.sum("_times").alias("size"))
    mean = F.sum(F.col(value_col).cast("double") * F.col("_times")) / F.col("size")
    return (
        attach(ranked, group_sizes, group_cols)
        .groupBy(*group_cols, "size")
        .agg(
            mean.alias("mean"),
            *(
                _quantile(value_col, q, interpolate).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return one row per group with the median of each double column in `value_cols`."""
    unpivoted = df.unpivot(list(group_cols), list(value_cols), "_column", "_value")
    medians = exact_quantiles(unpivoted, [*group_cols, "_column"], "_value", median=0.5)
    return medians.groupBy(*group_cols).pivot("_column", list(value_cols)).max("median")


def _quantile(value_col: str, fraction: float, interpolate: bool) -> Column:
    position = (F.col("size") - 1) * Decimal(str(fraction))
    lower, upper = (
        F.max(F.when(F.col("_first_place") <= index, F.col(value_col)))
        for index in (F.floor(position), F.ceil(position))
    )
    if not interpolate:
        return lower
    return (lower + (upper - lower) * (position % 1)).cast("double")
