"""Equipment analytics: folder rollups, overdue inspections, sticker life and unit coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import (
    INSTALLATION,
    REPLACEMENT,
    all_not_null,
    is_completed,
    is_device,
    is_folder,
    is_not_deleted,
)
from heatgrade.functions.times import (
    day_of,
    seconds_to_days,
    start_of_day,
    month_of,
    seconds_between,
)
from heatgrade.operators.defects import UNIT_KEY, with_open_defect_count
from heatgrade.operators.equipment import (
    get_all_equipment,
    explode_ancestor_paths,
    with_plant,
)
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import highest, with_running_aggregates
from heatgrade.operators.quantiles import exact_quantiles
from heatgrade.operators.readings import get_active_inspections, get_active_steps
from heatgrade.operators.work import at_live_points
from heatgrade.parameters import job
from heatgrade.sources.editions import drafting
from heatgrade.sources.tables import Tables

# 2^14 buckets give a sketch of about 8 KB with a standard error below 1%.
HLL_LG_CONFIG_K = 14


@job
def folder_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active devices and their points, stickers and open defects per active folder.

    Each folder's totals include devices at any depth below it.
    """
    tables = Tables(spark, data_dir)
    join_keys = ["facility_id", "equipment_path"]
    equipment = get_all_equipment(tables).filter(
        is_not_deleted() & all_not_null(*join_keys)
    )
    metric_cols = ["total_point_count", "total_sticker_count", "open_defects"]
    totals = (
        explode_ancestor_paths(
            with_open_defect_count(
                equipment.filter(is_device()), tables["equipment_defect"]
            )
        )
        .groupBy("facility_id", F.col("ancestor_path").alias("equipment_path"))
        .agg(
            F.count("*").alias("devices"),
            *(F.sum(name).alias(name) for name in metric_cols)
        )
    )
    folders = equipment.filter(is_folder()).selectExpr(
        "equipment_id AS folder_id", *join_keys
    )
    return (
        attach(folders, totals, join_keys)
        .fillna(0, ["devices", *metric_cols])
        .drop("facility_id")
    )


@job
def overdue_equipment(
    spark: SparkSession, data_dir: str, *, as_of: date, max_days: int = 60
) -> DataFrame:
    """Find active devices with no completed inspection in the `max_days` before `as_of`."""
    tables = Tables(spark, data_dir)
    latest_inspections = (
        tables["inspection"]
        .filter(is_completed() & (F.col("started_at") < start_of_day(as_of)))
        .groupBy("equipment_id")
        .agg(F.max("started_at").alias("last_inspected_at"))
    )
    overdue = (
        get_all_equipment(tables)
        .filter(is_not_deleted() & is_device())
        .select("equipment_id", "plant_id")
        .join(latest_inspections, "equipment_id", "left")
        .withColumn("days_since", F.datediff(F.lit(as_of), day_of("last_inspected_at")))
        .filter(F.isnull("days_since") | (F.col("days_since") > max_days))
    )
    return with_open_defect_count(overdue, tables["equipment_defect"])


@job
def sticker_service_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many days stickers last before replacement, per equipment type."""
    tables = Tables(spark, data_dir)
    installations = (
        tables["sticker_installation"]
        .filter(all_not_null("control_point_id", "installed_at"))
        .filter(F.col("kind").isin(INSTALLATION, REPLACEMENT))
        .groupBy("control_point_id", "installed_at")
        .agg(F.bool_or(F.col("kind") == REPLACEMENT).alias("is_replacement"))
    )
    lifetimes = (
        with_running_aggregates(
            installations,
            ["control_point_id"],
            ["installed_at"],
            fitted_at=highest("installed_at"),
        )
        .filter(F.col("is_replacement") & all_not_null("fitted_at"))
        .withColumn(
            "days", seconds_to_days(seconds_between("fitted_at", "installed_at"))
        )
    )
    lifetimes_with_type = at_live_points(
        lifetimes, get_all_equipment(tables), "equipment_type_name"
    )
    return exact_quantiles(
        lifetimes_with_type, ["equipment_type_name"], "days", median_days=0.5
    ).selectExpr(
        "equipment_type_name",
        "size AS replacements",
        "mean AS mean_days",
        "median_days",
    )


@job
def approx_units_covered(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Estimate the distinct units with readings per plant, by month and across `ALL` months.

    Publishes one HyperLogLog sketch per plant and month to `unit_sketches`, then computes the
    estimates from those sketches.
    """
    tables = Tables(spark, data_dir)
    dated_inspections = get_active_inspections(tables["inspection"]).filter(
        all_not_null("inspected_at")
    )
    inspections = with_plant(dated_inspections, tables)
    sketches = (
        get_active_steps(tables["inspection_step"])
        .filter(all_not_null("unit_name"))
        .join(inspections, "inspection_id")
        .groupBy("plant_id", month_of("inspected_at").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64(*UNIT_KEY), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    with drafting(spark, output_dir) as draft:
        return estimate_units_from_sketches(draft.replace("unit_sketches", sketches))


def estimate_units_from_sketches(sketches: DataFrame) -> DataFrame:
    """Compute the `approx_units_covered` output from any subset of the stored sketches."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("ALL"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("plant_id", "period")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("units"),
        )
    )
