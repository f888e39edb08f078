"""Reading-level base tables for the defect reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heatgrade.operators.access import get_visible_scope
from heatgrade.operators.equipment import get_equipment_in_scope
from heatgrade.operators.images import image_keys
from heatgrade.operators.readings import (
    GRADE_COLUMNS,
    findings,
    get_findings_in_period,
    get_graded_steps,
    get_active_steps,
    load_rise_columns,
    with_inspector,
)
from heatgrade.parameters import ALL, Role, job
from heatgrade.period import Period
from heatgrade.sources.tables import Tables


@job
def finding_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading linked to a defect, with its equipment, contact type and inspector."""
    tables = Tables(spark, data_dir)
    columns = (
        "step_id",
        "inspection_id",
        "defect_id",
        "equipment_id",
        "plant_id",
        "inspected_at",
        "full_equipment_name",
        "defect_type_name",
        "unit_name",
        "defect_status",
        "is_panel",
    )
    findings_df = findings(tables).select(*columns, "inspector_id")
    return with_inspector(findings_df, tables).select(*columns, "full_name")


@job
def scoped_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    facility: str = ALL,
    folder: str = ALL,
) -> DataFrame:
    """Return findings for a period, facility and folder at the plants the requester can access.

    `folder` is a path prefix pattern. Passing `ALL` for `facility` or `folder` disables that
    filter. Plant names the requester cannot access yield no rows.
    """
    tables = Tables(spark, data_dir)
    scope = get_visible_scope(tables, requester, plant_names)
    tables = tables.of_plants(scope.plants)
    findings_df = get_findings_in_period(
        tables, get_equipment_in_scope(tables, scope, facility, folder), period
    )
    return findings_df.select(
        "step_id", "plant_id", "full_equipment_name", "unit_name", "inspected_at"
    )


@job
def reading_load_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active reading's load and its temperature rise normalised to full and half load.

    Normalising makes readings taken at different loads comparable.
    """
    columns = load_rise_columns()
    steps_df = get_active_steps(Tables(spark, data_dir)["inspection_step"])
    return steps_df.withColumns(columns).select("step_id", *columns)


@job
def reading_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active reading's grade from camera and sticker, and its excess over the limit."""
    return get_graded_steps(Tables(spark, data_dir)).select("step_id", *GRADE_COLUMNS)


@job
def step_image_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage keys of each reading's printable visual and thermal images."""
    tables = Tables(spark, data_dir)
    steps_df = tables["inspection_step"].withColumnRenamed("id", "step_id")
    return image_keys(steps_df, tables)
