"""Finding selection, sort orders and shared intermediate results for the protocol reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.grading import is_severe
from heatgrade.operators.access import Scope
from heatgrade.operators.equipment import get_equipment_in_scope
from heatgrade.operators.images import image_keys
from heatgrade.operators.readings import (
    get_findings_in_period,
    with_grades,
    with_inspector,
)
from heatgrade.period import Period
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

EQUIPMENT_ORDER = ("full_equipment_name", "defect_type_name", "unit_name", "step_id")

# Most severe grade first, then motors before switchgear within a grade.
SEVERITY_ORDER = ("criticality_numeric", "is_panel", *EQUIPMENT_ORDER)


class SharedResults(NamedTuple):
    """Materialized results that reports on the same equipment each filter to their own period.

    If a field is None, each report computes it separately.
    """

    findings: DataFrame | None = None
    images: DataFrame | None = None
    history: DataFrame | None = None
    inspections: DataFrame | None = None


NO_SHARED_RESULTS = SharedResults()


def get_protocol_findings(
    tables: Tables,
    scope: Scope,
    period: Period,
    include_developing: bool,
    shared_findings: DataFrame | None = None,
) -> DataFrame:
    """Return a protocol's graded findings, including those at the midnight that ends the period."""
    equipment = get_equipment_in_scope(tables, scope)
    findings = get_findings_in_period(
        tables,
        equipment,
        period,
        Period.through_next_midnight,
        gathered=shared_findings,
    )
    graded_df = with_grades(findings)
    filtered_df = graded_df if include_developing else graded_df.filter(is_severe())
    return filtered_df.withColumn("criticality_sort", F.col("criticality_numeric"))


def materialize_image_keys(
    tables: Tables, shared_findings: DataFrame
) -> DataFrame | None:
    """Materialize the `image_keys` of the `materialize_findings` output for reuse across reports.

    Rows with the same step id have their images merged, so their keys depend on which rows a report
    includes. Returns None if a duplicate id in a source table produces such rows, because the keys
    then cannot be shared.
    """
    steps = with_inspector(shared_findings.select("step_id", "inspector_id"), tables)
    if steps.groupBy("step_id").count().filter("count > 1").count():
        return None
    return materialize(image_keys(shared_findings, tables))
