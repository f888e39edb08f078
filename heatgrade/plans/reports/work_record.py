"""Work report: shift leads, plants, crews, hours worked and daily output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.arrays import collect_in_order
from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import day_of, seconds_to_hours
from heatgrade.operators.equipment import get_all_equipment
from heatgrade.operators.joins import attach
from heatgrade.operators.readings import get_active_inspections, with_inspector
from heatgrade.operators.shifts import (
    CREW_ARRAYS,
    work_log_to_shifts,
    match_to_shifts,
    shift_seconds,
    with_crew,
)
from heatgrade.operators.work import daily_inspections, count_daily_stickers
from heatgrade.parameters import job
from heatgrade.period import Period
from heatgrade.plans.reports.listings import staff
from heatgrade.plans.reports.publishing import (
    ResultBuilders,
    describe_request,
    publish_all,
)
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import FileFormat
from heatgrade.sources.tables import Tables

SHIFT_COLUMNS = (
    "full_name_major",
    "plant_name",
    "full_names_minor",
    "montage",
    "work_hours",
    "work_percentage",
    "control_points",
    "completed_inspections",
)


@job
def work_control(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Build the work report for all plants: one row per day, with one array element per shift.

    Does not check access permissions. Writes `data`, `shifts`, `inspectors` and `request`, and
    returns `data`. Row size grows with the fleet, so for large fleets read `shifts`, which has the
    same values with one row per shift, or run only `work_control_by_shift`.
    """
    results = work_results(Tables(spark, data_dir), period)
    return publish_all(
        spark, results, describe_request(period), output_dir, file_format
    )["data"]


def work_results(tables: Tables, period: Period) -> ResultBuilders:
    """Return the result builders for `work_control`, keyed by output name."""
    shifts = materialize(_get_period_shifts(tables, period))
    return {
        "data": partial(_collect_shifts_by_day, shifts),
        "shifts": lambda: shifts,
        "inspectors": partial(staff, tables),
    }


@job
def work_control_by_shift(
    spark: SparkSession, data_dir: str, *, period: Period
) -> DataFrame:
    """Build the work report with one row per shift, for fleets too large for one row per day.

    Each shift is assigned to its start date and shows its lead's totals for that whole day.
    Sticker counts are joined on the lead's name, so inspectors with the same name share one total.
    """
    return _get_period_shifts(Tables(spark, data_dir), period)


@job
def shift_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift with its duration in hours and the names and positions of its crew."""
    tables = Tables(spark, data_dir)
    return with_crew(work_log_to_shifts(tables["work_log"]), tables).select(
        "work_log_id",
        "inspector_id",
        *CREW_ARRAYS,
        seconds_to_hours(shift_seconds()).alias("work_hours"),
    )


@job
def inspection_shift_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each active inspection to every shift its inspector was leading at its start time.

    Use `matching_shifts` to find inspections that match no shift or multiple shifts.
    """
    tables = Tables(spark, data_dir)
    inspections = get_active_inspections(tables["inspection"])
    shifts = work_log_to_shifts(tables["work_log"])
    matches = materialize(match_to_shifts(inspections, "inspection_id", shifts))
    match_counts = matches.groupBy("inspection_id").agg(
        F.count("*").alias("matching_shifts")
    )
    matched = attach(matches, match_counts, ["inspection_id"])
    unmatched = attach(inspections, match_counts, ["inspection_id"]).filter(
        "matching_shifts IS NULL"
    )
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        .fillna(0, ["matching_shifts"])
        .select(
            "inspection_id",
            "work_log_id",
            "inspector_id",
            "inspected_at",
            "matching_shifts",
        )
    )


def _get_period_shifts(tables: Tables, period: Period) -> DataFrame:
    """Return the period's shifts that have a known lead and plant, with the lead's daily totals."""
    equipment = get_all_equipment(tables)
    plants = tables.lookup("plant").selectExpr("id AS plant_id", "name AS plant_name")
    shifts = with_crew(work_log_to_shifts(tables.during("work_log", period)), tables)
    enriched_shifts = with_inspector(shifts, tables, "inner").join(plants, "plant_id")

    stickers = count_daily_stickers(
        tables.during("sticker_installation", period), equipment
    )
    stickers_by_name = (
        with_inspector(stickers, tables, "inner")
        .filter(all_not_null("full_name"))
        .groupBy("full_name", "day")
        .agg(F.sum("montage").alias("montage"))
    )
    inspections = daily_inspections(tables.during("inspection", period), equipment)
    return (
        enriched_shifts.withColumn("day", day_of("started_at"))
        .transform(attach, stickers_by_name, ["full_name", "day"])
        .transform(attach, inspections, ["inspector_id", "day"])
        .fillna(0, ["control_points", "completed_inspections"])
        .withColumns(
            {
                "full_name_major": F.col("full_name"),
                "work_hours": seconds_to_hours(shift_seconds()),
                "work_percentage": F.col("installation_percentage"),
            }
        )
        .select("day", "started_at", "work_log_id", *SHIFT_COLUMNS)
    )


def _collect_shifts_by_day(shifts: DataFrame) -> DataFrame:
    sorted_shifts = collect_in_order("started_at", "work_log_id", *SHIFT_COLUMNS)
    return (
        shifts.groupBy("day")
        .agg(sorted_shifts.alias("shifts"))
        .select("day", *(f"shifts.{column}" for column in SHIFT_COLUMNS))
        .sortWithinPartitions("day")
    )
