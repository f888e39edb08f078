"""Persisted tables with the current grade and the grade history of each defect."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.grading import GRADE_NAMES
from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import start_of_day
from heatgrade.operators.joins import union_all
from heatgrade.operators.ordering import lowest, with_running_aggregates
from heatgrade.operators.readings import arrival, get_graded_findings
from heatgrade.parameters import ParameterError, job
from heatgrade.sources.editions import drafting
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.scratch import cleaning_up, materialize
from heatgrade.sources.tables import Tables

LATEST_FINDING_SCHEMA = """
    defect_id string, step_id string, started_at timestamp_ntz, criticality string,
    t_over_max_excess double, batch_no int, findings bigint"""
PROCESSED_STEPS_SCHEMA = (
    "step_id string, defect_id string, batch_no int, arrived_at timestamp_ntz"
)

# Columns stored per finding. Order matters: the first two determine which finding is the latest.
_FINDING_COLUMNS = (
    "started_at",
    "step_id",
    "criticality",
    "t_over_max_excess",
    "batch_no",
)


@job
def latest_finding_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date],
    through_batch: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Incrementally upsert each defect's latest graded finding into `latest_findings`.

    A finding arrives once both its step and its inspection have arrived, and `cutoffs` split the
    arrivals into batches numbered from 1. Batches are applied one at a time, as in scheduled runs,
    up to `through_batch` or the last batch. Returns the stored table.

    `taken_findings` logs each processed finding with its batch. A later run resumes from the last
    logged batch and processes every finding missing from the log, however early its timestamp.
    Cutoffs that would move a processed finding to another batch are rejected.
    """
    target = KeyedTable(
        spark, f"{output_dir}/latest_findings", LATEST_FINDING_SCHEMA, ["defect_id"]
    )
    processed = KeyedTable(
        spark, f"{output_dir}/taken_findings", PROCESSED_STEPS_SCHEMA, ["step_id"]
    )

    def get_batch_no(timestamp: Column) -> Column:
        return sum(
            ((timestamp >= start_of_day(day)).cast("int") for day in set(cutoffs)),
            F.lit(1),
        )

    batch_no = F.col("batch_no")
    arrival_batch = get_batch_no(F.col("arrived_at"))
    resume_batch, renumbered_count = (
        processed.read()
        .agg(F.max(batch_no), F.count_if(arrival_batch != batch_no))
        .first()
    )
    if renumbered_count:
        raise ParameterError(
            f"these cutoffs would move {renumbered_count} stored rows to other batches"
        )

    last_batch = len(set(cutoffs)) + 1 if through_batch is None else through_batch
    with cleaning_up():
        pending_findings = materialize(
            get_graded_findings(Tables(spark, data_dir))
            .withColumn("arrived_at", arrival())
            .withColumn("batch_no", arrival_batch)
            .filter(all_not_null("started_at"))
            .select("defect_id", "arrived_at", *_FINDING_COLUMNS)
            .join(processed.read(), "step_id", "left_anti"),
            partition_by="batch_no",
        )
        for current_batch in range(resume_batch or 1, last_batch + 1):
            # Include earlier batches to pick up late data; processed findings are skipped.
            upsert_findings(
                target, processed, pending_findings.filter(batch_no <= current_batch)
            )
    return target.read()


def upsert_findings(
    target: KeyedTable, processed: KeyedTable, findings: DataFrame
) -> None:
    """Upsert unprocessed findings into `target`, rewriting only the affected defects.

    The `processed` log is committed last. If that commit fails, a retry is idempotent, because each
    defect's finding count is recomputed from the log rather than incremented.
    """
    new_findings = materialize(findings.join(processed.read(), "step_id", "left_anti"))
    if new_findings.isEmpty():
        return
    finding = F.struct(*_FINDING_COLUMNS).alias("finding")
    count_marker = F.lit(1).alias("counted")
    merge_inputs = [
        new_findings.select("defect_id", finding, count_marker),
        target.read_matching(new_findings).select("defect_id", finding),
        processed.read_matching(new_findings, ["defect_id"]).select(
            "defect_id", count_marker
        ),
    ]
    merged = (
        union_all(merge_inputs)
        .groupBy("defect_id")
        .agg(F.max("finding").alias("latest"), F.count("counted").alias("findings"))
    )
    target.commit(target.next_batch(), merged.select("*", "latest.*"))
    processed.commit(processed.next_batch(), new_findings)


@job
def defect_grade_periods(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Write and return `grade_periods`, the SCD Type 2 history of each defect's grade.

    Findings with the same timestamp count once, with their worst grade. The current period has a
    null `valid_to`.
    """
    observations = (
        get_graded_findings(Tables(spark, data_dir))
        .filter(all_not_null("started_at"))
        .groupBy("defect_id", "started_at")
        .agg(F.min("criticality_numeric").alias("grade"))
    )
    # A period ends when a different grade is next observed, so all its rows share one `valid_to`.
    grade = F.col("grade")
    next_observed_at = {
        f"next_{level}": lowest(F.when(grade == level, F.col("started_at")))
        for level in GRADE_NAMES
    }
    grade_change_times = (
        F.when(grade != level, F.col(f"next_{level}")) for level in GRADE_NAMES
    )
    valid_to = F.least(*grade_change_times)
    periods = (
        with_running_aggregates(
            observations, ["defect_id"], [F.desc("started_at")], **next_observed_at
        )
        .groupBy("defect_id", "grade", valid_to.alias("valid_to"))
        .agg(
            F.min("started_at").alias("valid_from"), F.count("*").alias("observations")
        )
        .select("defect_id", "valid_from", "valid_to", "grade", "observations")
        .withColumn("is_current", F.isnull("valid_to"))
    )
    with drafting(spark, output_dir) as draft:
        return draft.replace("grade_periods", periods)
