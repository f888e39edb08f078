"""Intermediate results that are computed once and reused by protocols for the same equipment."""

from collections.abc import Iterable, Sequence

from heatgrade.operators.access import Scope
from heatgrade.operators.equipment import get_equipment_in_scope
from heatgrade.operators.protocols import SharedResults, materialize_image_keys
from heatgrade.operators.readings import materialize_findings
from heatgrade.period import Period
from heatgrade.plans.reports import duplicates, graded, history
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

# The finding columns that the reports output, plus the keys used to look up other data.
_REFERENCE_COLUMNS = (
    "plant_name",
    "equipment_id",
    "facility_id",
    "inspector_id",
    "inspected_at",
    "image_ids",
)
REQUIRED_COLUMNS = {
    *graded.COLUMNS,
    *history.COLUMNS,
    *duplicates.COLUMNS,
    *_REFERENCE_COLUMNS,
}


def share(
    tables: Tables,
    scope: Scope,
    facility: str,
    folder: str,
    periods: Sequence[Period],
    with_history: Sequence[Period],
) -> SharedResults:
    """Materialize the inputs shared by the reports for `periods` on one facility and folder.

    `with_history` lists the periods whose reports also include reading history.
    """
    enclosing_period = get_enclosing_period(periods)
    equipment_df = get_equipment_in_scope(tables, scope, facility, folder)
    findings_df = materialize_findings(
        tables, equipment_df, enclosing_period, REQUIRED_COLUMNS
    )
    readings_df = inspections_df = None
    if len(with_history) > 1:
        history_findings_df = findings_df.filter(
            get_enclosing_period(with_history).whole_days("inspected_at")
        )
        cutoff_date = max(period.first_day for period in with_history)
        readings_df = materialize(
            history.get_earlier_readings(
                tables, scope, history_findings_df, before=cutoff_date
            )
        )
    # With ingested (bucketed) tables, each report already reads only its own months of inspections.
    if not tables.is_bucketed:
        period_inspections_df = tables.during("inspection", enclosing_period)
        inspections_df = materialize(
            period_inspections_df.select("equipment_id", "started_at", "is_deleted")
        )
    return SharedResults(
        findings_df,
        materialize_image_keys(tables, findings_df),
        readings_df,
        inspections_df,
    )


def get_enclosing_period(periods: Iterable[Period]) -> Period:
    """Return the shortest period that contains all the given periods."""
    first_days, last_days = zip(
        *((period.first_day, period.last_day) for period in periods)
    )
    return Period(min(first_days), max(last_days))
