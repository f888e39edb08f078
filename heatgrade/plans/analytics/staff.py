"""Inspector working hours, productivity and crew networks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrade.functions.predicates import (
    all_not_null,
    has_positive_duration,
    is_not_deleted,
)
from heatgrade.functions.times import (
    day_of,
    seconds_to_hours,
    month_of,
    seconds_between,
)
from heatgrade.operators.equipment import get_all_equipment
from heatgrade.operators.graphs import (
    connected_components,
    count_neighbours,
    build_star_edges,
)
from heatgrade.operators.joins import attach, union_all
from heatgrade.operators.ordering import highest, with_running_aggregates
from heatgrade.operators.shifts import (
    work_log_to_shifts,
    explode_participants,
    shift_seconds,
)
from heatgrade.operators.work import (
    get_completed_inspections,
    daily_inspections,
    count_daily_stickers,
)
from heatgrade.parameters import job
from heatgrade.period import Period
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables


@job
def plant_work_calendar(
    spark: SparkSession, data_dir: str, *, period: Period
) -> DataFrame:
    """Return shifts, hours and consecutive idle days per non-deleted plant and calendar day."""
    tables = Tables(spark, data_dir)
    daily_work_df = (
        tables.during("work_log", period)
        .groupBy("plant_id", day_of("started_at").alias("day"))
        .agg(
            F.count("*").alias("shifts"),
            seconds_to_hours(
                F.sum(F.when(has_positive_duration(), shift_seconds()))
            ).alias("work_hours"),
        )
    )
    running_window = Window.partitionBy("plant_id").orderBy("day")
    last_work_day = F.max(F.when(F.col("shifts") > 0, F.col("day"))).over(
        running_window
    )
    day_before_period = F.date_sub(F.lit(period.first_day), 1)
    return (
        tables["plant"]
        .filter(is_not_deleted())
        .select(F.col("id").alias("plant_id"), F.explode(period.days()).alias("day"))
        .join(daily_work_df, ["plant_id", "day"], "left")
        .fillna(0, ["shifts", "work_hours"])
        .withColumn(
            "idle_days", F.datediff("day", F.coalesce(last_work_day, day_before_period))
        )
    )


@job
def shift_overlap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inspector's logged hours with the hours covered after merging overlaps.

    Overlapping or adjacent shifts merge into one interval, counted in `spells`, whether the
    inspector was the lead or a crew member.
    """
    tables = Tables(spark, data_dir)
    order_by = ["started_at", "completed_at", "work_log_id"]
    shifts_df = explode_participants(
        work_log_to_shifts(tables["work_log"]).filter(has_positive_duration()), tables
    )
    intervals_df = shifts_df.select("inspector_id", *order_by)
    running_df = with_running_aggregates(
        intervals_df, ["inspector_id"], order_by, reach=highest("completed_at")
    )
    non_overlapping_seconds = seconds_between(
        F.greatest("started_at", "reach"), F.greatest("completed_at", "reach")
    )
    return running_df.groupBy("inspector_id").agg(
        F.count("*").alias("shifts"),
        F.expr("count_if(reach IS NULL OR reach < started_at) AS spells"),
        seconds_to_hours(F.sum(shift_seconds())).alias("logged_hours"),
        seconds_to_hours(F.sum(non_overlapping_seconds)).alias("covered_hours"),
    )


@job
def inspector_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shifts, inspections, control points and stickers per inspector and day.

    Unlike the work record, this distinguishes inspectors with the same name and includes work
    done outside any shift.
    """
    tables = Tables(spark, data_dir)
    equipment_df = get_all_equipment(tables)
    shifts_df = tables["work_log"].filter(all_not_null("started_at"))
    activity_dfs = [
        shifts_df.select(
            "inspector_id", day_of("started_at").alias("day"), F.lit(1).alias("shifts")
        ),
        daily_inspections(tables["inspection"], equipment_df),
        count_daily_stickers(tables["sticker_installation"], equipment_df),
    ]
    metric_cols = ("shifts", "completed_inspections", "control_points", "montage")
    return (
        union_all(activity_dfs)
        .groupBy("inspector_id", "day")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
        .join(tables["inspector"].selectExpr("id AS inspector_id"), "inspector_id")
    )


@job
def inspector_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's monthly work hours, installation hours, readings and rank by readings."""
    tables = Tables(spark, data_dir)
    weighted_shift_seconds = shift_seconds() * F.zeroifnull("installation_percentage")
    hours_df = (
        tables["work_log"]
        .filter(has_positive_duration() & all_not_null("inspector_id"))
        .groupBy("inspector_id", month_of("started_at").alias("month"))
        .agg(
            seconds_to_hours(F.sum(shift_seconds())).alias("work_hours"),
            (seconds_to_hours(F.sum(weighted_shift_seconds)) / 100).alias(
                "installation_hours"
            ),
        )
    )
    reading_counts_df = (
        get_completed_inspections(tables)
        .groupBy("inspector_id", month_of("inspected_at").alias("month"))
        .agg(F.sum("readings").alias("readings"))
    )
    monthly_df = materialize(
        hours_df.join(reading_counts_df, ["inspector_id", "month"], "left")
        .fillna(0, ["readings"])
        .withColumn("readings_per_hour", F.col("readings") / F.col("work_hours"))
    )
    # Rank only the distinct totals: n readings yield at most about sqrt(2n) of them.
    rank_window = Window.partitionBy("month").orderBy(F.desc("readings"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    rank_keys = ["month", "readings"]
    ranks_df = (
        monthly_df.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.alias("month_rank"))
    )
    return attach(monthly_df, ranks_df, rank_keys)


@job
def crew_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of inspectors linked by shared shifts.

    `network_id` is the component's smallest inspector id. `colleagues` counts direct neighbours.
    """
    tables = Tables(spark, data_dir)
    nodes_df = tables["inspector"].selectExpr("id AS node")
    memberships_df = materialize(
        explode_participants(work_log_to_shifts(tables["work_log"]), tables)
        .selectExpr("inspector_id AS node", "work_log_id AS group")
        .join(nodes_df, "node")
    )
    return (
        connected_components(nodes_df, build_star_edges(memberships_df))
        .join(count_neighbours(memberships_df), "node", "left")
        .selectExpr(
            "node AS inspector_id",
            "component AS network_id",
            "component_size AS network_size",
            "coalesce(neighbours, 0) AS colleagues",
        )
    )
