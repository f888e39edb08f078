"""Severity grading for camera and sticker readings.

The load band determines which temperature rise is compared with which limit:

    band                        rise            limit       grade
    low                         observed        10          critical above the limit
    medium, with similar unit   at half load    30          emergency at or above the limit
    medium, no similar unit     fallback        t_excess    critical above the limit
    high                        at full load    t_excess    emergency at or above the limit,
    overload or unknown         observed        t_excess      critical more than 30 above it

All other readings, including those with missing values, are graded developing. The expressions
require the inspection step's columns and its defect type's `t_max` and `t_excess`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatgrade.functions import load, stickers
from heatgrade.functions.exact import Ratio

# Grade codes, most severe first, and their names.
CRITICAL, EMERGENCY, DEVELOPING = 1, 2, 3
GRADE_NAMES = {CRITICAL: "CRITICAL", EMERGENCY: "EMERGENCY", DEVELOPING: "DEVELOPING"}

# Fixed grading thresholds, in degrees.
LOW_LOAD_LIMIT = 10
HALF_LOAD_LIMIT = 30
EMERGENCY_RANGE = 30


@dataclass(frozen=True, eq=False)
class _GradingRule:
    """One row of the table in the module docstring. `margin` is the rise minus its limit."""

    margin: Ratio
    critical_above: int | None = None
    emergency_from: int | None = None

    def grade(self) -> Column:
        grade = F.lit(DEVELOPING)
        if self.emergency_from is not None:
            grade = F.when(self.margin >= self.emergency_from, EMERGENCY).otherwise(
                grade
            )
        if self.critical_above is not None:
            grade = F.when(self.margin > self.critical_above, CRITICAL).otherwise(grade)
        return grade


def _evaluate_by_rule(evaluate: Callable[[_GradingRule], Column]) -> Column:
    """Apply `evaluate` to the grading rule that matches each reading."""
    max_rise = F.col("t_excess")
    thresholds = {"critical_above": EMERGENCY_RANGE, "emergency_from": 0}
    low_rule = _GradingRule(Ratio.whole(load.rise() - LOW_LOAD_LIMIT), critical_above=0)
    similar_unit_rule = _GradingRule(
        load.rise_at_half_load() - HALF_LOAD_LIMIT, emergency_from=0
    )
    fallback_rule = _GradingRule(load.fallback_rise() - max_rise, critical_above=0)
    high_rule = _GradingRule(load.rise_at_full_load() - max_rise, **thresholds)
    overload_rule = _GradingRule(Ratio.whole(load.rise() - max_rise), **thresholds)
    return load.select_by_load_band(
        low=evaluate(low_rule),
        medium=F.when(F.isnull("t_similar_unit"), evaluate(fallback_rule)).otherwise(
            evaluate(similar_unit_rule)
        ),
        high=evaluate(high_rule),
        overload=evaluate(overload_rule),
    )


@cache
def camera_grade() -> Column:
    """Return the grade of the camera reading."""
    return _evaluate_by_rule(_GradingRule.grade)


@cache
def sticker_grade() -> Column:
    """The grade that the sticker earns. A sticker alone is never critical."""
    return F.when(stickers.reached_limit(), EMERGENCY).otherwise(DEVELOPING)


def grade_name(grade_code: Column) -> Column:
    """Map a grade code to its name."""
    return F.elt(grade_code, *map(F.lit, GRADE_NAMES.values()))


@cache
def camera_excess() -> Column:
    """Return the amount by which the camera reading exceeds its limit, or 0 if it does not."""
    return F.greatest(
        _evaluate_by_rule(lambda rule: rule.margin.as_double()), F.lit(0.0)
    )


@cache
def camera_margin() -> Ratio:
    """Return the exact margin of the camera reading over its limit; negative if below it."""
    return Ratio(
        _evaluate_by_rule(lambda rule: rule.margin.numerator),
        _evaluate_by_rule(lambda rule: rule.margin.denominator),
    )


def is_severe() -> Column:
    """True if the graded reading requires repair (emergency or critical)."""
    return F.col("criticality_numeric") <= EMERGENCY


def counts_by_grade() -> list[Column]:
    """Return `critical`, `emergency` and `developing` count aggregates for graded readings."""
    return [
        F.count_if(F.col("criticality_numeric") == grade_code).alias(name.lower())
        for grade_code, name in GRADE_NAMES.items()
    ]
