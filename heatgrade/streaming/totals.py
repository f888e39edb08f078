"""Streaming aggregations over uploaded data.

Devices can be offline for months, so none of these jobs uses a watermark: late rows are always
counted, and results do not depend on how uploads are split into micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null, is_completed, is_not_deleted
from heatgrade.functions.times import SECONDS_PER_HOUR, day_of, seconds_between
from heatgrade.operators.equipment import get_all_equipment, with_plant
from heatgrade.operators.joins import attach
from heatgrade.operators.work import at_live_points, sum_installed_stickers
from heatgrade.parameters import job
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables
from heatgrade.streaming.runner import StreamOutput, read_inbox_stream

WINDOW_DAYS = 7

DAILY_SCHEMA = """
    plant_id string, day date, inspections bigint, completed bigint, late_inspections bigint"""
STICKER_SCHEMA = "inspector_id bigint, day date, records bigint, montage bigint"


@job
def stream_daily_inspections(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_hours: int = 72,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Maintain `daily_inspections` per plant and route late uploads to `late_inspections`.

    Lateness depends only on the row itself: the delay between `started_at` and `synced_at`.
    """
    uploads = read_inbox_stream(
        spark, inbox_dir or data_dir, "inspection", files_per_batch
    )
    valid_inspections = uploads.filter(is_not_deleted() & all_not_null("started_at"))
    is_late = (
        seconds_between("started_at", "synced_at") > late_after_hours * SECONDS_PER_HOUR
    )
    output = StreamOutput(spark, output_dir)

    def merge_batch(totals: KeyedTable, batch_no: int, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        equipment_counts = batch_df.groupBy(
            "equipment_id", day_of("started_at").alias("day")
        ).agg(
            F.count_if(~is_late).alias("inspections"),
            F.count_if(~is_late & is_completed()).alias("completed"),
            F.count_if(is_late).alias("late_inspections"),
        )
        tables = Tables(batch_df.sparkSession, data_dir)
        counts = materialize(with_plant(materialize(equipment_counts), tables))
        plant_lookup = (
            counts.filter("late_inspections > 0")
            .select("equipment_id", "plant_id")
            .distinct()
        )
        late_inspections = attach(
            batch_df.filter(is_late), plant_lookup, ["equipment_id"], "inner"
        )
        output.append(late_inspections, "late_inspections", batch_no)
        totals.add(batch_no, counts)

    return output.merge(
        valid_inspections,
        "daily_inspections",
        DAILY_SCHEMA,
        ["plant_id", "day"],
        merge_batch,
    )


@job
def stream_weekly_defect_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Maintain `weekly_defect_rate`: the share of readings with a defect.

    Rates are computed per defect type over a sliding 7-day window.
    """
    steps = read_inbox_stream(
        spark, inbox_dir or data_dir, "inspection_step", files_per_batch
    )
    day = day_of("started_at")
    group_keys = ["defect_type_id", "window_start"]
    rates = (
        steps.filter(is_not_deleted() & all_not_null("defect_type_id", "started_at"))
        .withColumn(
            "window_start", F.explode(F.sequence(F.date_sub(day, WINDOW_DAYS - 1), day))
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("readings"),
            F.count("defect_id").alias("defect_readings"),
        )
        .withColumn("defect_rate", F.col("defect_readings") / F.col("readings"))
    )
    return StreamOutput(spark, output_dir).update(
        rates, "weekly_defect_rate", group_keys
    )


@job
def stream_sticker_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Maintain `sticker_totals` per inspector and day, deduplicating re-sent records."""
    uploads = read_inbox_stream(
        spark, inbox_dir or data_dir, "sticker_installation", files_per_batch
    )
    records = uploads.filter(all_not_null("inspector_id", "installed_at")).drop(
        "synced_at"
    )
    group_keys = ["inspector_id", "day"]

    def merge_batch(totals: KeyedTable, batch_no: int, batch_df: DataFrame) -> None:
        control_point_totals = materialize(
            batch_df.withColumn("day", day_of("installed_at"))
            .groupBy("control_point_id", *group_keys)
            .agg(F.count("*").alias("records"), sum_installed_stickers())
        )
        equipment = get_all_equipment(Tables(batch_df.sparkSession, data_dir))
        totals.add(batch_no, at_live_points(control_point_totals, equipment))

    output = StreamOutput(spark, output_dir)
    return output.merge(
        records.dropDuplicates(),
        "sticker_totals",
        STICKER_SCHEMA,
        group_keys,
        merge_batch,
    )
