"""Electrical load factors and temperature rises normalized to a reference load.

Contact heating is proportional to the square of the current, so a rise observed at load factor k
becomes rise / k² at full load and rise / (2k)² at half load.
"""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatgrade.functions.exact import Ratio

# Load bands and the load factor thresholds between them.
LOW = "LOW"
MEDIUM = "MEDIUM"
HIGH = "HIGH"
OVERLOAD = "OVERLOAD"
MEDIUM_FROM = Decimal("0.3")
HIGH_FROM = Decimal("0.6")
HIGH_THROUGH = Decimal("1")

# Load factors above this are treated as data entry errors.
MAX_PLAUSIBLE_LOAD = Decimal("1.5")

# A ratio of two nine-digit currents either equals one of these thresholds or differs by at least
# 1e-10, while floating-point error is about 1e-16. Comparisons with this tolerance are thus exact.
_EPSILON = 1e-12


@cache
def load_factor() -> Column:
    """Return measured / nominal current as a signed double, or null if either is null or 0."""
    measured = F.col("measured_current").cast("double")
    return F.when(measured != 0, F.try_divide(measured, "nominal_current"))


def exact_load_factor() -> Ratio:
    """Return the exact load factor for rounding. Like scaled rises, it needs `if_load_known`."""
    measured = F.col("measured_current")
    nominal = F.col("nominal_current")
    return Ratio(F.when(nominal < 0, -measured).otherwise(measured), F.abs(nominal))


def if_load_known(value: Column) -> Column:
    """Return `value`, or null if the load factor is null."""
    return F.when(load_factor().isNotNull(), value)


def is_load_below(threshold: Decimal) -> Column:
    """True if the load factor is < `threshold`, which must have at most one decimal place."""
    return load_factor() < float(threshold) - _EPSILON


def is_load_at_most(threshold: Decimal) -> Column:
    """True if the load factor is <= `threshold`, which must have at most one decimal place."""
    return load_factor() < float(threshold) + _EPSILON


def select_by_load_band(
    *,
    low: Column | str,
    medium: Column | str,
    high: Column | str,
    overload: Column | str
) -> Column:
    """Select a value by the reading's load band. An unknown load is treated as overload."""
    return (
        F.when(is_load_below(MEDIUM_FROM), low)
        .when(is_load_below(HIGH_FROM), medium)
        .when(is_load_at_most(HIGH_THROUGH), high)
        .otherwise(overload)
    )


def load_band() -> Column:
    """Return the name of the reading's load band."""
    return select_by_load_band(low=LOW, medium=MEDIUM, high=HIGH, overload=OVERLOAD)


def has_plausible_load() -> Column:
    """True if both currents are positive and the load factor is at most `MAX_PLAUSIBLE_LOAD`."""
    has_positive_currents = F.expr("measured_current > 0 AND nominal_current > 0")
    return has_positive_currents & is_load_at_most(MAX_PLAUSIBLE_LOAD)


def is_scalable() -> Column:
    """True if the load is known and not low. Scaling a rise from a low load amplifies noise."""
    return ~is_load_below(MEDIUM_FROM)


@cache
def rise() -> Column:
    """Return the unit's temperature rise above ambient."""
    return F.col("t_observed") - F.col("t_environment")


@cache
def rise_at_full_load() -> Ratio:
    """Return the temperature rise scaled to nominal current."""
    return Ratio(rise() * _squared("nominal_current"), _squared("measured_current"))


@cache
def rise_at_half_load() -> Ratio:
    """Return the temperature rise over a similar unit, scaled to half the nominal current."""
    temperature_diff = F.col("t_observed") - F.col("t_similar_unit")
    return Ratio(
        temperature_diff * _squared("nominal_current"), _squared("measured_current") * 4
    )


@cache
def fallback_rise() -> Ratio:
    """Return the full-load rise, assuming a load factor at the upper bound of the medium band."""
    return Ratio(rise(), F.lit(HIGH_FROM * HIGH_FROM))


def _squared(column: str) -> Column:
    return F.col(column) * F.col(column)
