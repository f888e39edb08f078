"""Temperature rise features, normalised to be comparable across contact types and loads."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions import load

# Defaults for a missing or invalid permitted rise and load factor.
TYPICAL_LIMIT = 50.0
TYPICAL_LOAD = 0.65

# Extrapolating from a low load amplifies noise, so the result is shrunk towards the ratio of a
# healthy contact. At HALF_WEIGHT_LOAD, the reading and the healthy ratio have equal weight.
HEALTHY_RISE_RATIO = 0.33
HALF_WEIGHT_LOAD = 0.35

MAX_RISE_RATIO = 3.0

# A power of two, so that floating-point sums of ratios are exact regardless of summation order.
RISE_RATIO_STEP = 1 / 32


def with_rise_ratios(readings_df: DataFrame) -> DataFrame:
    """Add the observed (`seen_share`) and full-load (`full_load_share`) rise-to-limit ratios.

    Both are null if the observed or ambient temperature is null or 0.
    """
    rise_limit = F.when(
        F.col("t_excess") > 0, F.col("t_excess").cast("double")
    ).otherwise(TYPICAL_LIMIT)
    load_factor = F.when(load.has_plausible_load(), load.load_factor())
    load_squared = F.pow(load_factor.otherwise(TYPICAL_LOAD), 2)
    prior_weight = HALF_WEIGHT_LOAD**4
    is_measured = F.expr("t_observed != 0 AND t_environment != 0")
    observed_ratio = F.when(is_measured, load.rise().cast("double") / rise_limit)
    full_load_ratio = (
        observed_ratio * load_squared + HEALTHY_RISE_RATIO * prior_weight
    ) / (F.pow(load_squared, 2) + prior_weight)
    ratios = {"seen_share": observed_ratio, "full_load_share": full_load_ratio}
    return readings_df.withColumns(ratios).withColumns(
        {
            name: quantize(F.col(name), RISE_RATIO_STEP, MAX_RISE_RATIO)
            for name in ratios
        }
    )


def quantize(value: Column, step: float, upper: float) -> Column:
    """Clip `value` to [0, `upper`] to limit the effect of typos; round to a multiple of `step`."""
    num_steps = F.rint(_clip(value.cast("double"), 0.0, upper) / step)
    return F.when(value.isNotNull(), num_steps * step)


def piecewise_linear_features(
    name: str, value: Column, *knots: float
) -> dict[str, Column]:
    """Expand `value` into one ramp per interval between `knots`, for a piecewise linear fit."""
    return {
        f"{name}_ramp_{index}": _clip(value, lower, upper) - lower
        for index, (lower, upper) in enumerate(pairwise(knots), start=1)
    }


def _clip(value: Column, lower: float, upper: float) -> Column:
    """Clip `value` to [`lower`, `upper`]; null becomes `lower`."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
