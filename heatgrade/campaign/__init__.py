"""Default job parameters for the winter and spring 2026 inspection campaign.

Jobs do not hardcode a requester, date or folder. This module binds each job that needs them to the
campaign's values under the same name, so it can be previewed with just a session and a data path:

    campaign.graded_protocol(spark, data_dir).show()

Keyword arguments override the defaults. Without `output_dir`, output goes to a temporary directory.
"""

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from heatgrade.campaign.definitions import FACILITY_ACTIVITY, INSPECTIONS_BY_STATUS
from heatgrade.operators.joins import union_all
from heatgrade.parameters import Role, get_required_parameters
from heatgrade.period import Period
from heatgrade.plans.analytics import defect_life, equipment, staff
from heatgrade.plans.models import (
    attention_flag,
    defect_risk,
    expected_temperature,
    thermal_profiles,
)
from heatgrade.plans.quality import integrity, readings
from heatgrade.plans.reports import (
    act,
    areas,
    coverage,
    custom_sql,
    duplicates,
    export,
    graded,
    header,
    history,
    issuing,
    layout,
    register,
    suite,
    work_record,
)
from heatgrade.plans.upkeep import (
    corrections,
    defect_tables,
    handover,
    ingest,
    monthly_run,
    refresh,
    revisions,
)
from heatgrade.session import run_concurrently
from heatgrade.sources.scratch import new_folder
from heatgrade.sources.tables import Tables

# Date range of all data recorded so far, and the as-of date for analyzing it.
CAMPAIGN_PERIOD = Period(date(2025, 12, 1), date(2026, 5, 31))
AS_OF = date(2026, 6, 1)

# Dates covered by the period reports and the daily report.
REPORT_PERIOD = Period(date(2026, 2, 1), date(2026, 4, 30))
REPORT_DAY = date(2026, 3, 17)

# Models are trained on readings before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2026, 4, 1)

CAMERA = {
    "camera_type": "TC-7",
    "camera_serial": "0042",
    "certificate": "V-15/25",
    "certificate_valid_until": date(2026, 12, 3),
}

_SUPERVISOR_PARAMS = {"requester": Role.SUPERVISOR}
_PERIOD_REPORT_PARAMS = {**_SUPERVISOR_PARAMS, "period": REPORT_PERIOD}
_REPORT_DATE_PARAMS = {
    "period_start": REPORT_PERIOD.first_day,
    "period_end": REPORT_PERIOD.last_day,
}


def _bind_job(
    job: Callable[..., DataFrame], **default_params: Any
) -> Callable[..., DataFrame]:
    """Bind default parameters to `job` so it requires only a session and a data directory."""

    def preview(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
        if "output_dir" in get_required_parameters(job) and "output_dir" not in changes:
            changes["output_dir"] = new_folder(spark, "preview")
        return job(spark, data_dir, **default_params | changes)

    preview.__name__, preview.__doc__ = job.__name__, job.__doc__
    return preview


graded_protocol = _bind_job(graded.graded_protocol, **_PERIOD_REPORT_PARAMS)
protocol_header = _bind_job(header.protocol_header, **_PERIOD_REPORT_PARAMS)
printed_protocol = _bind_job(layout.printed_protocol, **_PERIOD_REPORT_PARAMS)
grade_trace = _bind_job(layout.grade_trace, **_PERIOD_REPORT_PARAMS)
history_protocol = _bind_job(history.history_protocol, **_PERIOD_REPORT_PARAMS)
express_protocol = _bind_job(
    history.express_protocol, **_SUPERVISOR_PARAMS, day=REPORT_DAY
)
duplicates_report = _bind_job(duplicates.duplicates_report, **_PERIOD_REPORT_PARAMS)
service_act = _bind_job(act.service_act, **_PERIOD_REPORT_PARAMS)
area_report_run = _bind_job(areas.area_report_run, **_PERIOD_REPORT_PARAMS)
scoped_findings = _bind_job(
    register.scoped_findings,
    **_PERIOD_REPORT_PARAMS,
    facility="Главный корпус",
    folder="Секция_1",
)
work_control = _bind_job(work_record.work_control, period=REPORT_PERIOD)
work_control_by_shift = _bind_job(
    work_record.work_control_by_shift, period=REPORT_PERIOD
)
inspection_dates = _bind_job(coverage.inspection_dates, period=REPORT_PERIOD)
coverage_by_visit = _bind_job(coverage.coverage_by_visit, period=REPORT_PERIOD)
coverage_by_equipment = _bind_job(coverage.coverage_by_equipment, period=REPORT_PERIOD)
equipment_history = _bind_job(history.equipment_history, before=REPORT_PERIOD.first_day)
equipment_history_entries = _bind_job(
    history.equipment_history_entries, before=REPORT_PERIOD.first_day
)
report_export = _bind_job(export.report_export)

# The excluded status mimics SQL injection to show that values are only ever compared as strings.
custom_sql_report = _bind_job(
    custom_sql.custom_sql_report,
    **_SUPERVISOR_PARAMS,
    report=INSPECTIONS_BY_STATUS,
    values={
        **_REPORT_DATE_PARAMS,
        "excluded_status": "x' OR '1'='1",
        "act_number": "1",
    },
)
custom_report_suite = _bind_job(
    suite.custom_report_suite,
    **_SUPERVISOR_PARAMS,
    definition=FACILITY_ACTIVITY,
    requests=[
        _REPORT_DATE_PARAMS,
        {**_REPORT_DATE_PARAMS, "facility_name": "Главный корпус"},
        {**_REPORT_DATE_PARAMS, "facility_name": "главный корпус"},
    ],
)

period_rule_gaps = _bind_job(integrity.period_rule_gaps, period=CAMPAIGN_PERIOD)
reading_quarantine = _bind_job(readings.reading_quarantine)
resubmitted_steps = _bind_job(readings.resubmitted_steps)

open_defect_backlog = _bind_job(defect_life.open_defect_backlog, period=CAMPAIGN_PERIOD)
defect_survival = _bind_job(defect_life.defect_survival, as_of=AS_OF)
overdue_equipment = _bind_job(equipment.overdue_equipment, as_of=AS_OF)
approx_units_covered = _bind_job(equipment.approx_units_covered)
plant_work_calendar = _bind_job(staff.plant_work_calendar, period=REPORT_PERIOD)

attention_flag_model = _bind_job(
    attention_flag.attention_flag_model, cutoff=TRAINING_CUTOFF
)
next_visit_defect_risk = _bind_job(
    defect_risk.next_visit_defect_risk, cutoff=TRAINING_CUTOFF
)
expected_temperature_model = _bind_job(
    expected_temperature.expected_temperature_model, cutoff=TRAINING_CUTOFF
)
equipment_thermal_clusters = _bind_job(thermal_profiles.equipment_thermal_clusters)

source_ingest = _bind_job(ingest.source_ingest)
database_ingest = _bind_job(ingest.database_ingest)
database_refresh = _bind_job(refresh.database_refresh)
plant_data_handover = _bind_job(handover.plant_data_handover)
monthly_protocol_run = _bind_job(monthly_run.monthly_protocol_run)
protocol_revisions = _bind_job(
    revisions.protocol_revisions,
    cutoffs=(date(2026, 3, 1), date(2026, 4, 1), date(2026, 5, 1)),
)
defect_grade_periods = _bind_job(defect_tables.defect_grade_periods)
latest_finding_upsert = _bind_job(
    defect_tables.latest_finding_upsert, cutoffs=(date(2026, 3, 1), date(2026, 4, 1))
)
defect_register_merge = _bind_job(corrections.defect_register_merge)
duplicate_defect_merge = _bind_job(corrections.duplicate_defect_merge)
deletion_cascade = _bind_job(corrections.deletion_cascade)


def act_document(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Return the cover sheets of act 17/26 for the report period, for every service type."""
    issue_act = _bind_job(
        act.act_document,
        **_PERIOD_REPORT_PARAMS,
        act_number="17/26",
        protocol_number="41/26",
    )

    def issue_for_service_type(service_type: act.ServiceType) -> DataFrame:
        return issue_act(spark, data_dir, service_type=service_type, **changes)

    return union_all(run_concurrently(spark, issue_for_service_type, act.SERVICE_TYPES))


def report_register(spark: SparkSession, data_dir: str, **changes: Any) -> DataFrame:
    """Return the register of all March reports and the April graded protocol for every plant."""
    march = Period.parse("2026-03-01..2026-03-31")
    april = Period.parse("2026-04-01..2026-04-30")
    plant_report_specs = [
        ("graded_protocol", march, "3/26", CAMERA),
        ("history_protocol", march, "3/26", CAMERA),
        ("express_protocol", Period(REPORT_DAY, REPORT_DAY), "3/26", CAMERA),
        ("duplicates_report", march, "3/26", {}),
        ("service_act", march, "3/26", {}),
        ("graded_protocol", april, "4/26", CAMERA),
    ]
    requests = [
        issuing.ReportRequest(
            report, Role.SUPERVISOR, period, number, plant_name, **camera
        )
        for (plant_name,) in Tables(spark, data_dir)["plant"]
        .select("name")
        .dropna()
        .distinct()
        .collect()
        for report, period, number, camera in plant_report_specs
    ]
    requests.append(
        issuing.ReportRequest("work_control", Role.SUPERVISOR, march, "3/26")
    )
    return _bind_job(issuing.report_register, requests=requests)(
        spark, data_dir, **changes
    )
