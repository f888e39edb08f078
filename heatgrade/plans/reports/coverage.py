"""Inspection dates and control point and sticker coverage for each plant.

The inspection dates and the coverage by visit include deleted inspections and cut off at 00:00 on
the period's last day. The coverage by equipment excludes deleted inspections and uses whole days.

Functions that accept `stored` read from that DataFrame instead of the full inspection table. It
must contain all inspections in the period.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrade.functions.collation import CODE_POINT, Alphabet
from heatgrade.functions.names import folder_label
from heatgrade.functions.predicates import is_device, is_not_deleted
from heatgrade.functions.times import day_of
from heatgrade.operators.equipment import get_equipment_with_plant_name
from heatgrade.operators.ordering import flag_first_rows, with_row_number
from heatgrade.parameters import job
from heatgrade.period import Period
from heatgrade.sources.tables import Tables

FOLDER = ("facility_name", "full_folder_name")
TOTAL_COLUMNS = ("total_point_count", "total_sticker_count")


@job
def inspection_dates(
    spark: SparkSession, data_dir: str, *, period: Period
) -> DataFrame:
    """Return each plant's distinct inspection dates, numbered, for the protocol header."""
    tables = Tables(spark, data_dir)
    return dates_inspected(
        get_header_inspections(tables, period), get_equipment_with_plant_name(tables)
    )


@job
def coverage_by_visit(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period,
    alphabet: Alphabet = CODE_POINT
) -> DataFrame:
    """Sum control points and stickers per folder, counting each device once per visit."""
    tables = Tables(spark, data_dir)
    return summary_by_visit(
        tables, get_equipment_with_plant_name(tables), period, alphabet
    )


@job
def coverage_by_equipment(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period,
    alphabet: Alphabet = CODE_POINT
) -> DataFrame:
    """Sum control points and stickers per folder, counting each inspected device once."""
    tables = Tables(spark, data_dir)
    return summary_by_equipment(
        tables, get_equipment_with_plant_name(tables), period, alphabet
    )


def get_header_inspections(
    tables: Tables, period: Period, stored: DataFrame | None = None
) -> DataFrame:
    """Return the inspections used for the inspection dates and the coverage by visit."""
    inspections = tables.around("inspection", period) if stored is None else stored
    return inspections.filter(period.to_last_midnight("started_at"))


def get_whole_day_inspections(
    tables: Tables, period: Period, stored: DataFrame | None = None
) -> DataFrame:
    """Return the inspections started on any day of the period, including deleted ones."""
    if stored is None:
        return tables.during("inspection", period)
    return stored.filter(period.whole_days("started_at"))


def dates_inspected(inspections: DataFrame, equipment: DataFrame) -> DataFrame:
    """Build the `inspection_dates` rows for the given inspections and equipment."""
    date_window = Window.partitionBy("plant_name").orderBy("inspection_date")
    return (
        inspections.select(
            "equipment_id", day_of("started_at").alias("inspection_date")
        )
        .join(equipment, "equipment_id")
        .select("plant_name", "inspection_date")
        .distinct()
        .withColumn("row_no", F.row_number().over(date_window).cast("long"))
    )


def get_visit_weighted_coverage(
    tables: Tables,
    equipment: DataFrame,
    period: Period,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return the inspected devices with their totals multiplied by their visit count."""
    inspections = get_header_inspections(tables, period, stored)
    visit_counts = inspections.groupBy("equipment_id").agg(F.count("*").alias("visits"))
    devices = equipment.filter(is_device()).join(visit_counts, "equipment_id")
    return devices.withColumns(
        {name: F.col(name) * F.col("visits") for name in TOTAL_COLUMNS}
    )


def summary_by_visit(
    tables: Tables,
    equipment: DataFrame,
    period: Period,
    alphabet: Alphabet,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build the `coverage_by_visit` rows. `starts_facility` flags where to print a heading."""
    folder_totals = _sum_by_folder(
        get_visit_weighted_coverage(tables, equipment, period, stored), alphabet
    )
    return flag_first_rows(
        folder_totals, ["plant_name", "facility_name"], "starts_facility"
    )


def summary_by_equipment(
    tables: Tables,
    equipment: DataFrame,
    period: Period,
    alphabet: Alphabet,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build the `coverage_by_equipment` rows for the given equipment."""
    inspected_ids = (
        get_whole_day_inspections(tables, period, stored)
        .filter(is_not_deleted())
        .select("equipment_id")
    )
    devices = equipment.filter(is_device()).join(
        inspected_ids.distinct(), "equipment_id"
    )
    return _sum_by_folder(devices, alphabet)


def _sum_by_folder(devices: DataFrame, alphabet: Alphabet) -> DataFrame:
    folder_totals = (
        devices.withColumn("full_folder_name", folder_label())
        .groupBy("plant_name", *FOLDER)
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    numbered = with_row_number(folder_totals, ["plant_name"], FOLDER, alphabet)
    return numbered.select("plant_name", "row_no", *FOLDER, *TOTAL_COLUMNS)
