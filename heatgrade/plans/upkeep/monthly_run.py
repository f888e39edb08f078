"""Resumable job that publishes the graded findings for every plant and month.

    <output_dir>/findings/month=<first day>/plant=<key>/   the published findings
    <output_dir>/manifest/                                 one row per completed plant and month

A month is complete only once it is in the manifest. Partial output from an interrupted run is
overwritten when that month is published again.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.grading import counts_by_grade
from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import month_of
from heatgrade.operators.joins import union_all
from heatgrade.operators.readings import GRADE_COLUMNS, build_findings, with_grades
from heatgrade.parameters import ParameterError, job
from heatgrade.session import run_concurrently
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.schemas import INSPECTION_MONTH
from heatgrade.sources.scratch import cleaning_up, materialize
from heatgrade.sources.sinks import write_by_plant
from heatgrade.sources.tables import Tables

FINDING_COLUMNS = (
    "step_id",
    "inspection_id",
    "defect_id",
    "equipment_id",
    "plant_id",
    "inspected_at",
    "full_equipment_name",
    "defect_type_name",
    "unit_name",
    "defect_status",
    "is_panel",
)

MANIFEST_SCHEMA = """
    plant_id string, month date, critical bigint, emergency bigint, developing bigint,
    worst_excess double"""


@job
def monthly_protocol_run(
    spark: SparkSession,
    data_dir: str,
    *,
    months_per_instalment: int = 3,
    max_instalments: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Publish all graded findings by month and plant, and return the output manifest.

    Months are processed in batches of `months_per_instalment`, with the manifest as the checkpoint.
    `max_instalments` limits the number of batches; a later run with the same `output_dir` resumes.
    """
    if months_per_instalment < 1:
        raise ParameterError("months_per_instalment must be at least 1")
    manifest = KeyedTable(
        spark, f"{output_dir}/manifest", MANIFEST_SCHEMA, ["plant_id", "month"]
    )
    with cleaning_up():
        findings = _get_pending_findings(
            Tables(spark, data_dir), _collect_distinct_months(manifest.read())
        )
        months = _collect_distinct_months(findings)
        for _ in range(len(months) if max_instalments is None else max_instalments):
            pending_months = sorted(months - _collect_distinct_months(manifest.read()))
            if not pending_months:
                break
            _publish(
                findings, pending_months[:months_per_instalment], output_dir, manifest
            )
    return manifest.read()


def _get_pending_findings(tables: Tables, completed_months: set[date]) -> DataFrame:
    """Return graded findings for pending months. On an ingested copy, completed months are pruned."""
    is_pending = all_not_null("started_at") & ~month_of("started_at").isin(
        *completed_months
    )
    pending_findings = build_findings(
        tables,
        lambda source: source.outside("inspection", completed_months).filter(
            is_pending
        ),
        lambda source: source.outside(
            "inspection_step", completed_months, INSPECTION_MONTH
        ),
    )
    return materialize(
        with_grades(pending_findings)
        .filter(all_not_null("plant_id"))
        .select(
            *FINDING_COLUMNS, *GRADE_COLUMNS, month_of("inspected_at").alias("month")
        )
        .hint("rebalance", "month", "plant_id"),
        partition_by="month",
    )


def _collect_distinct_months(df: DataFrame) -> set[date]:
    return {row.month for row in df.select("month").distinct().collect()}


def _publish(
    findings: DataFrame, months: Sequence[date], output_dir: str, manifest: KeyedTable
) -> None:
    """Write the months concurrently, then commit manifest entries computed from the written files."""

    def write_month(month: date) -> DataFrame:
        month_findings = findings.filter(F.col("month") == month).drop("month")
        written = write_by_plant(
            month_findings, output_dir, f"findings/month={month}", "plant_id"
        )
        return written.withColumn("month", F.lit(month))

    manifest_entries = (
        union_all(run_concurrently(findings.sparkSession, write_month, months))
        .groupBy("plant_id", "month")
        .agg(*counts_by_grade(), F.max("t_over_max_excess").alias("worst_excess"))
    )
    manifest.commit(manifest.next_batch(), manifest_entries)
