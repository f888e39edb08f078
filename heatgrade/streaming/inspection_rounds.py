"""Sessionize uploaded inspections into the rounds that inspectors actually performed.

Spark's session windows would have to drop late rows or rewrite every session in every batch.
Instead, the stored rounds serve as the state, and each batch writes only the rounds it changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null, is_not_deleted
from heatgrade.functions.times import epoch_seconds, seconds_between
from heatgrade.operators.equipment import with_plant
from heatgrade.parameters import job
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables
from heatgrade.streaming.runner import StreamOutput, read_inbox_stream

SESSION_GAP_SECONDS = 3600

SESSION_KEYS = ("inspector_id", "plant_id")

SCHEMA = """
    inspector_id bigint, plant_id string, first_at timestamp_ntz, last_at timestamp_ntz,
    inspections bigint"""


@job
def stream_inspection_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Maintain `inspection_rounds`: sessions per inspector and plant, with gaps of up to an hour.

    A late upload can extend a round or merge two rounds into one that replaces both.
    """
    uploads = read_inbox_stream(
        spark, inbox_dir or data_dir, "inspection", files_per_batch
    )
    valid_inspections = uploads.filter(
        is_not_deleted() & all_not_null("inspector_id", "started_at")
    )
    visits = with_plant(valid_inspections, Tables(spark, data_dir)).select(
        *SESSION_KEYS, "started_at"
    )
    output = StreamOutput(spark, output_dir)
    return output.merge(
        visits, "inspection_rounds", SCHEMA, [*SESSION_KEYS, "first_at"], merge_visits
    )


def merge_visits(rounds: KeyedTable, batch_no: int, visits: DataFrame) -> None:
    """Merge a micro-batch of visits into the stored rounds.

    Visits in the same clock hour always belong to one round, so they are pre-aggregated by hour.
    This leaves at most a row or two per inspector, plant and hour, even for a busy shared login.
    """
    new = materialize(
        visits.groupBy(*SESSION_KEYS, _time_bucket("started_at").alias("hour"))
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.count("*").alias("inspections"),
            F.lit(True).alias("is_new"),
        )
        .drop("hour")
    )
    stored_rounds = _get_candidate_rounds(rounds.read(), new).withColumn(
        "is_new", F.lit(False)
    )
    intervals = materialize(_with_round_start(new.unionByName(stored_rounds)))
    changed_rounds = (
        intervals.groupBy(*SESSION_KEYS, F.col("round_start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("inspections").alias("inspections"),
            F.bool_or("is_new").alias("is_changed"),
        )
        .filter("is_changed")
    )
    rounds.commit(
        batch_no,
        changed_rounds,
        removals=intervals.filter("NOT is_new AND first_at > round_start"),
    )


def _get_candidate_rounds(stored_rounds: DataFrame, new: DataFrame) -> DataFrame:
    """Return stored rounds that could merge with a new interval, to avoid shuffling all history."""
    session_gap = F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))
    padded_intervals = new.withColumns(
        {
            "first_at": F.col("first_at") - session_gap,
            "last_at": F.col("last_at") + session_gap,
        }
    )
    hours = F.explode(
        F.sequence(_time_bucket("first_at"), _time_bucket("last_at"))
    ).alias("hour")
    recent_rounds = stored_rounds.filter(
        F.col("last_at") >= padded_intervals.agg(F.min("first_at")).scalar()
    )
    affected_hours = padded_intervals.select(*SESSION_KEYS, hours)
    candidates = recent_rounds.select("*", hours).join(
        affected_hours, [*SESSION_KEYS, "hour"], "left_semi"
    )
    return candidates.drop("hour").distinct()


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(
        F.floor(epoch_seconds(timestamp_col)).cast("long") / SESSION_GAP_SECONDS
    )


def _with_round_start(pieces: DataFrame) -> DataFrame:
    """Add `round_start`, the start time of the round that each interval belongs to."""
    window = Window.partitionBy(*SESSION_KEYS).orderBy("first_at", "is_new")
    previous_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_round = seconds_between(previous_max_end, "first_at") <= SESSION_GAP_SECONDS
    return pieces.withColumn(
        "round_start", F.when(is_same_round, None).otherwise(F.col("first_at"))
    ).withColumn("round_start", F.max("round_start").over(window))
