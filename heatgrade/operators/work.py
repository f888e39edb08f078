"""Work metrics: readings taken, control points covered and stickers installed.

Each fact table is aggregated to its own grain before being joined to another, to avoid fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.predicates import (
    all_not_null,
    is_completed,
    is_installation,
    is_not_deleted,
)
from heatgrade.functions.times import day_of
from heatgrade.operators.equipment import (
    explode_active_control_points,
    active_point_count,
)
from heatgrade.operators.readings import get_active_inspections
from heatgrade.sources.tables import Tables


def row_sticker_count() -> Column:
    """Return a row's installed sticker count: 0 if not an installation, null if unknown."""
    return F.when(is_installation(), F.col("count")).otherwise(0)


def sum_installed_stickers() -> Column:
    """Return the sum of `row_sticker_count`, aliased as `montage`."""
    return F.sum(row_sticker_count()).alias("montage")


def at_live_points(
    installations: DataFrame, equipment: DataFrame, *columns: str
) -> DataFrame:
    """Join sticker installations to the active control points of `equipment` and its `columns`."""
    return installations.join(
        explode_active_control_points(equipment, *columns), "control_point_id"
    )


def get_completed_inspections(tables: Tables) -> DataFrame:
    """Return completed inspections with their active step count as `readings`."""

    def join_step_counts(subset: Tables) -> DataFrame:
        steps = subset["inspection_step"].filter(is_not_deleted())
        step_counts = steps.groupBy("inspection_id").agg(F.count("*").alias("readings"))
        completed = get_active_inspections(subset["inspection"].filter(is_completed()))
        return completed.join(step_counts, "inspection_id", "left").fillna(
            0, ["readings"]
        )

    return tables.by_inspection(join_step_counts)


def count_daily_stickers(installations: DataFrame, equipment: DataFrame) -> DataFrame:
    """Count installed stickers (`montage`) per `inspector_id` and `day`."""
    return (
        at_live_points(
            installations.filter(all_not_null("inspector_id", "installed_at")),
            equipment,
        )
        .groupBy("inspector_id", day_of("installed_at").alias("day"))
        .agg(sum_installed_stickers())
    )


def daily_inspections(inspections: DataFrame, equipment: DataFrame) -> DataFrame:
    """Count `completed_inspections` and the `control_points` covered per `inspector_id` and `day`.

    Control points are not deduplicated: equipment inspected twice has its points counted twice.
    """
    point_counts = equipment.select(
        "equipment_id", active_point_count().alias("points")
    )
    return (
        inspections.filter(is_completed() & all_not_null("inspector_id", "started_at"))
        .join(point_counts, "equipment_id", "left")
        .groupBy("inspector_id", day_of("started_at").alias("day"))
        .agg(
            F.count("*").alias("completed_inspections"),
            F.zeroifnull(F.sum("points")).alias("control_points"),
        )
    )
