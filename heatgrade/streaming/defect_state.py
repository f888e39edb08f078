"""Track each defect's latest two temperatures and peak temperature from uploaded readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null, is_not_deleted
from heatgrade.operators.ordering import top_n_per_group
from heatgrade.parameters import job
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.schemas import MEASUREMENT_TYPE
from heatgrade.sources.scratch import materialize
from heatgrade.streaming.runner import StreamOutput, read_inbox_stream

SUDDEN_RISE_DEGREES = 10

OBSERVATION_COLUMNS = ("defect_id", "started_at", "t_observed")

# `previous_at` is stored so that a late-arriving reading can be ordered between the latest two.
SCHEMA = f"""
    defect_id string, last_at timestamp_ntz, last_t_observed {MEASUREMENT_TYPE},
    previous_at timestamp_ntz, previous_t_observed {MEASUREMENT_TYPE}, peak_t_observed {MEASUREMENT_TYPE},
    is_heating boolean"""


@job
def stream_defect_state(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Maintain `defect_state` with one fixed-size row per defect, flagging sudden heating.

    Readings with the same timestamp are deduplicated to the highest temperature, so the result
    is unaffected by re-sent steps or arrival order.
    """
    steps = read_inbox_stream(
        spark, inbox_dir or data_dir, "inspection_step", files_per_batch
    )
    readings = steps.filter(
        is_not_deleted() & all_not_null(*OBSERVATION_COLUMNS)
    ).select(*OBSERVATION_COLUMNS)
    output = StreamOutput(spark, output_dir)
    state = output.merge(
        readings, "defect_state", SCHEMA, ["defect_id"], merge_readings
    )
    return state.drop("previous_at")


def merge_readings(state: KeyedTable, batch_no: int, readings: DataFrame) -> None:
    """Merge a micro-batch of readings into the stored state of the affected defects."""
    stored_readings = state.read_matching(readings).selectExpr(
        "defect_id",
        "stack(2, last_at, last_t_observed, previous_at, previous_t_observed)"
        " AS (started_at, t_observed)",
        "peak_t_observed AS peak",
    )
    observations = materialize(
        readings.withColumn("peak", F.col("t_observed"))
        .unionByName(stored_readings.filter(all_not_null("started_at")))
        .groupBy("defect_id", "started_at")
        .agg(F.max("t_observed").alias("t_observed"), F.max("peak").alias("peak"))
    )
    peaks = observations.groupBy("defect_id").agg(
        F.max("peak").alias("peak_t_observed")
    )
    latest_two = (
        top_n_per_group(observations, ["defect_id"], [F.desc("started_at")], 2, "age")
        .groupBy("defect_id")
        .agg(
            *(
                F.max(F.when(F.col("age") == rank, F.col(column))).alias(
                    f"{prefix}_{suffix}"
                )
                for rank, prefix in ((1, "last"), (2, "previous"))
                for column, suffix in (
                    ("started_at", "at"),
                    ("t_observed", "t_observed"),
                )
            )
        )
    )
    temperature_delta = F.col("last_t_observed") - F.col("previous_t_observed")
    is_heating = F.coalesce(temperature_delta > SUDDEN_RISE_DEGREES, F.lit(False))
    state.commit(
        batch_no,
        latest_two.join(peaks, "defect_id").withColumn("is_heating", is_heating),
    )
