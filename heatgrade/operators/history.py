"""Build the history of defect readings for each piece of equipment."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from heatgrade.functions.arrays import collect_in_order
from heatgrade.operators.equipment import facilities
from heatgrade.operators.readings import (
    get_active_defects,
    get_active_steps,
    join_inspections,
    with_temperature_limits,
)
from heatgrade.period import Period
from heatgrade.sources.tables import Tables

# Readings before this date are excluded from equipment history.
HISTORY_START_DATE = date(2026, 1, 1)

# Maps each history array column to the entry column it is collected from.
HISTORY_ARRAYS = {
    "history_unit_name": "unit_name",
    "history_detected_at": "started_at",
    "history_t_sticker": "t_sticker",
    "history_t_observed": "t_observed",
    "history_t_environment": "t_environment",
    "history_t_excess": "t_excess",
}


def get_history_entries(
    tables: Tables, equipment: DataFrame, since: date, before: date
) -> DataFrame:
    """Return one row per defect reading of the given equipment in the range [`since`, `before`).

    An entry takes its equipment and unit from the defect, and its plant from the equipment's
    facility. `t_excess` is the limit of the defect type, not a measurement.
    """
    period = Period(since, before - timedelta(days=1))
    equipment_plants = equipment.selectExpr(
        "equipment_id AS defect_equipment_id", "facility_id"
    ).join(
        facilities(tables.lookup("plant")).select("facility_id", "plant_id"),
        "facility_id",
    )
    defects = get_active_defects(tables["equipment_defect"]).join(
        equipment_plants, "defect_equipment_id"
    )

    def get_steps_in_period(subset: Tables) -> DataFrame:
        return get_active_steps(subset.during("inspection_step", period))

    # Bucketed tables join inspections without a shuffle. Otherwise, join defects first to cut rows.
    if tables.is_bucketed:
        steps = join_inspections(tables, get_steps_in_period).join(defects, "defect_id")
    else:
        steps = join_inspections(
            tables,
            lambda subset: get_steps_in_period(subset).join(defects, "defect_id"),
        )
    return with_temperature_limits(steps, tables).selectExpr(
        "defect_equipment_id AS equipment_id",
        "plant_id",
        "started_at",
        "step_id",
        "defect_unit_name AS unit_name",
        "t_sticker",
        "t_observed",
        "t_environment",
        "t_excess",
    )


def collect_history_arrays(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group entries by `group_cols` and collect them into parallel arrays, newest first."""
    value_cols = [
        column for column in HISTORY_ARRAYS.values() if column != "started_at"
    ]
    newest_first = collect_in_order(
        "started_at", "step_id", *value_cols, descending=True
    )
    array_exprs = (
        f"entries.{column} AS {name}" for name, column in HISTORY_ARRAYS.items()
    )
    return (
        entries.groupBy(*group_cols)
        .agg(newest_first.alias("entries"))
        .selectExpr(*group_cols, *array_exprs)
    )
