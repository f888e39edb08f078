"""Reissue monthly protocols as numbered revisions when findings arrive late.

Each version of the output contains `findings`, with the rows of all revisions so far, and
`protocols`, with the current revision for each plant and month. A run publishes both atomically.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.grading import is_severe
from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import start_of_day, month_of
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import with_row_number
from heatgrade.operators.protocols import SEVERITY_ORDER
from heatgrade.operators.readings import arrival, get_graded_findings
from heatgrade.parameters import job
from heatgrade.sources.editions import Edition, drafting
from heatgrade.sources.scratch import cleaning_up, materialize
from heatgrade.sources.sinks import create_empty_df
from heatgrade.sources.tables import Tables

FINDINGS, PROTOCOLS = "findings", "protocols"

# The leading columns of both outputs. Stored findings also include `_DETAIL_COLUMNS`.
_SCHEMAS = {
    FINDINGS: """
        plant_id string, month date, revision int, run_no int, step_id string, row_no bigint,
        previous_row_no bigint, criticality string""",
    PROTOCOLS: """
        plant_id string, month date, revision int, run_no int, findings bigint,
        new_findings bigint, renumbered_findings bigint""",
}
_DETAIL_COLUMNS = (
    "equipment_id",
    "inspected_at",
    "t_sticker",
    "t_environment",
    "t_similar_unit",
    "t_observed",
    "measured_current",
    "nominal_current",
    "t_max",
    "t_excess",
    "t_over_max_excess",
    "criticality",
    *SEVERITY_ORDER,
)
_PROTOCOL_KEY = ["plant_id", "month"]


@job
def protocol_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = (),
    through_run: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Update each plant's monthly protocol of severe findings, and return all revisions.

    There is one run per cutoff, covering the findings that arrived before that day, plus a final
    run covering all findings. Runs execute in order, from the last one that issued a revision up to
    `through_run`. `row_no` is a finding's position in the revision, and `previous_row_no` is its
    position in the previous revision, or null if the finding is new.
    """
    runs = list(enumerate([*sorted(set(cutoffs)), None], start=1))
    (last_run,) = (
        _read_or_empty(spark, output_dir, PROTOCOLS).agg(F.max("run_no")).first()
    )
    with cleaning_up():
        findings = materialize(
            get_graded_findings(Tables(spark, data_dir))
            .filter(is_severe() & all_not_null("plant_id", "inspected_at"))
            .withColumns({"month": month_of("inspected_at"), "arrived_at": arrival()})
            .select(*_PROTOCOL_KEY, *_DETAIL_COLUMNS, "arrived_at")
        )
        for run_no, cutoff in runs[(last_run or 1) - 1 : through_run]:
            issue_revisions(findings, run_no, cutoff, output_dir)
    return _read_or_empty(spark, output_dir, FINDINGS)


def issue_revisions(
    findings: DataFrame, run_no: int, cutoff: date | None, output_dir: str
) -> None:
    """Issue the next revision of each protocol that has new findings as of `cutoff`.

    Nothing else is written, so a run without new findings is a no-op. Previously issued findings
    are included regardless of their arrival time.
    """
    spark = findings.sparkSession
    finding_key = [*_PROTOCOL_KEY, "step_id"]
    is_new = F.isnull("previous_row_no")
    has_arrived = (
        F.lit(True) if cutoff is None else F.col("arrived_at") < start_of_day(cutoff)
    )
    with cleaning_up(), drafting(spark, output_dir) as draft:
        current_protocols = _read_or_empty(spark, output_dir, PROTOCOLS)
        issued_findings = _read_or_empty(spark, output_dir, FINDINGS).join(
            current_protocols, [*_PROTOCOL_KEY, "revision"], "semi"
        )
        previous_positions = issued_findings.selectExpr(
            *finding_key, "row_no AS previous_row_no"
        )
        eligible_findings = findings.join(
            previous_positions, finding_key, "left"
        ).filter(has_arrived | ~is_new)
        pending_revisions = materialize(
            eligible_findings.filter(is_new)
            .select(*_PROTOCOL_KEY)
            .distinct()
            .join(current_protocols, _PROTOCOL_KEY, "left")
            .selectExpr(
                *_PROTOCOL_KEY,
                "zeroifnull(revision) + 1 AS revision",
                f"{run_no} AS run_no",
            )
        )
        if pending_revisions.isEmpty():
            return
        revised_findings = with_row_number(
            attach(eligible_findings, pending_revisions, _PROTOCOL_KEY, "inner"),
            _PROTOCOL_KEY,
            SEVERITY_ORDER,
        )
        revised_protocols = (
            draft.add(FINDINGS, revised_findings, partition_by=["month"])
            .groupBy(*pending_revisions.columns)
            .agg(
                F.count("*").alias("findings"),
                F.count_if(is_new).alias("new_findings"),
                F.count_if(F.expr("row_no != previous_row_no")).alias(
                    "renumbered_findings"
                ),
            )
        )
        draft.replace(
            PROTOCOLS,
            revised_protocols.unionByName(
                current_protocols.join(pending_revisions, _PROTOCOL_KEY, "left_anti")
            ),
        )


def _read_or_empty(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    edition = Edition(spark, output_dir)
    empty_df = create_empty_df(spark, _SCHEMAS[table_name])
    return (
        edition.read(table_name).select(*empty_df.columns)
        if edition.number
        else empty_df
    )
