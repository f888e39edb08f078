"""Referential integrity and cross-table consistency checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null, is_not_deleted
from heatgrade.functions.times import start_of_day, month_of
from heatgrade.operators.access import explode_grants, group_plants_by_name
from heatgrade.operators.equipment import (
    get_all_equipment,
    active_point_count,
    with_plant,
)
from heatgrade.operators.joins import union_all
from heatgrade.operators.readings import get_active_inspections
from heatgrade.parameters import job
from heatgrade.period import Period
from heatgrade.sources.tables import Tables

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "inspection": {"equipment_id": "equipment", "inspector_id": "inspector"},
    "inspection_step": {
        "inspection_id": "inspection",
        "defect_id": "equipment_defect",
        "defect_type_id": "defect_type",
        "image_ids": "inspection_image",
    },
    "equipment_defect": {"equipment_id": "equipment"},
    "equipment": {"plant_id": "plant"},
    "sticker_installation": {"control_point_id": "control_point"},
    "work_log": {"inspector_id": "inspector", "plant_id": "plant"},
    "work_log_inspector": {"work_log_id": "work_log"},
}


@job
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and soft-deleted references per foreign key; reports drop such rows."""
    tables = Tables(spark, data_dir)
    return union_all(
        _check_foreign_key(
            tables[table], column, _get_referenced_keys(tables, parent_table)
        ).select(F.lit(f"{table}.{column}").alias("reference"), "*")
        for table, foreign_keys in FOREIGN_KEYS.items()
        for column, parent_table in foreign_keys.items()
    )


@job
def point_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment whose stored control point total differs from its active point count."""
    return (
        get_all_equipment(Tables(spark, data_dir))
        .select(
            "equipment_id",
            "plant_id",
            F.col("total_point_count").alias("stored_points"),
            active_point_count().alias("live_points"),
        )
        .withColumn("difference", F.zeroifnull("stored_points") - F.col("live_points"))
        .filter("difference != 0")
    )


@job
def ungranted_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspectors who recorded inspections at a plant they have no access grant for."""
    tables = Tables(spark, data_dir)
    inspectors = tables["inspector"].selectExpr("id AS inspector_id", "plant_ids")
    return (
        with_plant(get_active_inspections(tables["inspection"]), tables)
        .groupBy("inspector_id", "plant_id")
        .agg(
            F.count("*").alias("inspections"),
            F.min("inspected_at").alias("first_at"),
            F.max("inspected_at").alias("last_at"),
        )
        .join(inspectors, "inspector_id")
        .filter("array_contains(plant_ids, plant_id) IS NOT TRUE")
        .drop("plant_ids")
    )


@job
def missing_namesake_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing grants of inspectors who can access only some plants sharing a name.

    Such a name appears in the inspector's plant list, but requests for it are denied.
    """
    tables = Tables(spark, data_dir)
    plants_by_name = group_plants_by_name(tables.lookup("plant")).withColumn(
        "plant_id", F.explode("plant_ids")
    )
    missing_plant_ids = F.array_except("plant_ids", "granted").alias(
        "missing_plant_ids"
    )
    return (
        explode_grants(tables["inspector"])
        .join(plants_by_name, "plant_id")
        .select("inspector_id", "plant_name", missing_plant_ids)
        .filter(F.size("missing_plant_ids") > 0)
        .distinct()
    )


@job
def image_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag images that are `UNUSED`, `REUSED` for different equipment, or `DELETED_IN_USE`."""
    tables = Tables(spark, data_dir)
    inspections = tables["inspection"].selectExpr("id AS inspection_id", "equipment_id")
    usage_counts = (
        tables["inspection_step"]
        .filter(is_not_deleted() & (F.size("image_ids") > 0))
        .join(inspections, "inspection_id", "left")
        .select(
            "equipment_id", F.explode(F.array_distinct("image_ids")).alias("image_id")
        )
        .groupBy("image_id")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("equipment_id").alias("equipment_count"),
        )
    )
    is_in_use = F.col("step_count") > 0
    active_image_problem = F.when(~is_in_use, "UNUSED").when(
        F.col("equipment_count") > 1, "REUSED"
    )
    problem = F.when(is_not_deleted(), active_image_problem).when(
        is_in_use, "DELETED_IN_USE"
    )
    return (
        tables["inspection_image"]
        .withColumnRenamed("id", "image_id")
        .join(usage_counts, "image_id", "left")
        .fillna(0, ["step_count", "equipment_count"])
        .select("image_id", problem.alias("problem"), "step_count", "equipment_count")
        .filter(all_not_null("problem"))
    )


@job
def period_rule_gaps(
    spark: SparkSession, data_dir: str, *, period: Period
) -> DataFrame:
    """Count active inspections under each period boundary rule, per plant and month of `period`.

    Reports use different month boundaries (see `Period`), which explains why their totals differ.
    """
    tables = Tables(spark, data_dir)
    inspected_at = F.col("inspected_at")
    month = F.col("month")
    monthly_counts = (
        with_plant(
            get_active_inspections(tables["inspection"]).filter(
                all_not_null("inspected_at")
            ),
            tables,
        )
        .groupBy("plant_id", month_of("inspected_at").alias("own_month"))
        .agg(
            F.count("*").alias("all"),
            F.count_if(inspected_at == start_of_day(month_of("inspected_at"))).alias(
                "at_first_instant"
            ),
            F.count_if(inspected_at <= start_of_day(F.last_day("inspected_at"))).alias(
                "to_last_midnight"
            ),
        )
    )
    whole_days_count = _sum_for_month(month, "all")
    next_midnight_count = _sum_for_month(F.add_months(month, 1), "at_first_instant")
    return (
        monthly_counts.withColumn("month", F.explode(period.months()))
        .groupBy("plant_id", "month")
        .agg(
            whole_days_count.alias("whole_days"),
            (whole_days_count + next_midnight_count).alias("through_next_midnight"),
            _sum_for_month(month, "to_last_midnight").alias("to_last_midnight"),
        )
    )


def _sum_for_month(month: Column, count_col: str) -> Column:
    return F.sum(F.when(F.col("own_month") == month, F.col(count_col)).otherwise(0))


def _get_referenced_keys(tables: Tables, table_name: str) -> DataFrame:
    """Return a table's ids with an `is_dead` flag, always false if it has no `is_deleted` column."""
    if table_name == "control_point":
        df = tables["equipment"].select(F.inline("control_points"))
    else:
        df = tables[table_name]
    is_deleted_sql = (
        "is_deleted IS NOT FALSE" if "is_deleted" in df.columns else "false"
    )
    return df.selectExpr("id", f"{is_deleted_sql} AS is_dead")


def _check_foreign_key(
    df: DataFrame, column: str, referenced_keys: DataFrame
) -> DataFrame:
    """Return one row of reference counts, pre-aggregating to avoid skew from nulls and hot keys."""
    is_array = dict(df.dtypes)[column].startswith("array")
    key_values = df.select(
        (F.explode(column) if is_array else F.col(column)).alias("id")
    )
    conditions = {
        "total_refs": "true",
        "null_refs": "id IS NULL",
        "unknown_refs": "id IS NOT NULL AND is_dead IS NULL",
        "dead_refs": "is_dead",
    }
    agg_exprs = (
        f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}"
        for name, condition in conditions.items()
    )
    return (
        key_values.groupBy("id")
        .count()
        .join(referenced_keys, "id", "left")
        .selectExpr(*agg_exprs)
    )
