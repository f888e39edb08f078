"""Filter and count open defects, and detect duplicate registrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.arrays import sort_key
from heatgrade.functions.predicates import all_not_null, is_open
from heatgrade.operators.joins import attach

# A unit is one contact or phase of one piece of equipment.
UNIT_KEY = ("equipment_id", "unit_name")


def filter_open_unit_defects(defects: DataFrame) -> DataFrame:
    """Return the open defects with a non-null equipment id and unit name."""
    return defects.filter(is_open() & all_not_null(*UNIT_KEY))


def earliest_defect_id() -> Column:
    """Aggregate to the id of the earliest detected defect, with nulls last and ties broken by id."""
    return F.min(sort_key("detected_at", "id"))["id"]


def find_duplicated_units(defects: DataFrame) -> DataFrame:
    """Return one row per unit with multiple open defects. Supports streaming input."""
    return (
        filter_open_unit_defects(defects)
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("open_defects"),
            earliest_defect_id().alias("first_defect_id"),
            F.max("detected_at").alias("last_detected_at"),
        )
        .filter("open_defects > 1")
    )


def find_duplicated_defects(defects: DataFrame) -> DataFrame:
    """Return each open defect of a duplicated unit, with the `find_duplicated_units` columns."""
    open_defects = filter_open_unit_defects(defects).selectExpr(
        "id AS defect_id", *UNIT_KEY, "detected_at"
    )
    return attach(open_defects, find_duplicated_units(defects), UNIT_KEY, "inner")


def with_open_defect_count(equipment: DataFrame, defects: DataFrame) -> DataFrame:
    """Add `open_defects`, the number of open defects directly on each piece of equipment."""
    open_defects = defects.filter(is_open())
    counts = open_defects.groupBy("equipment_id").agg(
        F.count("*").alias("open_defects")
    )
    return equipment.join(counts, "equipment_id", "left").fillna(0, ["open_defects"])
