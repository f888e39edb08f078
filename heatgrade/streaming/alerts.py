"""Streaming alerts, emitted as soon as the triggering upload arrives.

As in all streaming jobs, uploads are read from `inbox_dir`, which defaults to `data_dir`, and
lookup tables are read from `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heatgrade.functions.grading import is_severe
from heatgrade.functions.predicates import all_not_null
from heatgrade.operators.defects import UNIT_KEY, find_duplicated_units
from heatgrade.operators.readings import (
    build_findings_for_batch,
    get_active_steps,
    with_grades,
    with_temperature_limits,
)
from heatgrade.parameters import job
from heatgrade.sources.tables import Tables
from heatgrade.streaming.runner import StreamOutput, read_inbox_stream

ALERT_SCHEMA = """
    step_id string, plant_id string, full_equipment_name string, unit_name string,
    criticality string, t_over_max_excess double, synced_at timestamp_ntz"""

_STEP_COLUMNS = (
    "step_id",
    "unit_name",
    "criticality",
    "t_over_max_excess",
    "synced_at",
)


@job
def stream_severe_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Grade uploaded readings and append one row to `alerts` per critical or emergency finding."""
    steps = read_inbox_stream(
        spark, inbox_dir or data_dir, "inspection_step", files_per_batch
    )
    output = StreamOutput(spark, output_dir)

    def write_alerts(batch_df: DataFrame, batch_no: int) -> None:
        tables = Tables(batch_df.sparkSession, data_dir)
        graded = with_grades(
            with_temperature_limits(
                get_active_steps(batch_df).filter(all_not_null("defect_id")), tables
            )
        )
        severe = graded.filter(is_severe()).select(
            "inspection_id", "defect_id", *_STEP_COLUMNS
        )
        alerts = build_findings_for_batch(tables, severe).select(
            *StructType.fromDDL(ALERT_SCHEMA).names
        )
        output.append(alerts, "alerts", batch_no)

    output.for_each_batch(steps, "alerts", write_alerts)
    return output.read("alerts", ALERT_SCHEMA)


@job
def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Upsert units with two or more open defects into `duplicate_alerts`."""
    defects = read_inbox_stream(
        spark, inbox_dir or data_dir, "equipment_defect", files_per_batch
    )
    output = StreamOutput(spark, output_dir)
    return output.update(find_duplicated_units(defects), "duplicate_alerts", UNIT_KEY)
