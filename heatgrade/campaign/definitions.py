"""Custom SQL reports for the campaign, which also serve as examples for writing new ones."""

from datetime import date

from heatgrade.parameters import ALL
from heatgrade.plans.reports.custom_sql import Parameter, SqlReport
from heatgrade.plans.reports.suite import ReportDefinition

_DATE_PARAMETERS = [
    Parameter("period_start", date, required=True, opens=["inspection"]),
    Parameter("period_end", date, required=True, closes=["inspection"]),
]

INSPECTIONS_BY_STATUS = SqlReport(
    """
    SELECT e.plant_id, i.status,
           count(*) AS inspections,
           count(DISTINCT i.equipment_id) AS equipment_count,
           max(i.started_at) AS last_started_at
    FROM inspection i JOIN equipment e ON e.id = i.equipment_id
    WHERE NOT i.is_deleted
      AND i.started_at::date BETWEEN :period_start AND :period_end
      AND (i.status IS NULL OR i.status IS DISTINCT FROM :excluded_status)
      AND array_contains(:plant_ids, e.plant_id)
    GROUP BY e.plant_id, i.status
    """,
    (
        *_DATE_PARAMETERS,
        Parameter("excluded_status", str),
        Parameter("act_number", str),
    ),
)

_FACILITY_CHOICES_SQL = f"""
    SELECT '{ALL}' AS name
    UNION
    SELECT facility.name
    FROM plant LATERAL VIEW explode(facilities) AS facility
    WHERE NOT plant.is_deleted AND NOT facility.is_deleted
      AND plant.id IN (SELECT explode(plant_ids) FROM inspector WHERE id = :current_inspector_id)
"""

_SELECTED_EQUIPMENT_SQL = f"""
    SELECT id FROM equipment
    WHERE array_contains(:plant_ids, plant_id) AND :facility_name IN ('{ALL}', facility_name)
"""

FACILITY_ACTIVITY = ReportDefinition(
    {
        "visits": f"""
            SELECT started_at::date AS day, count(*) AS visits
            FROM inspection
            WHERE NOT is_deleted AND started_at::date BETWEEN :period_start AND :period_end
              AND equipment_id IN ({_SELECTED_EQUIPMENT_SQL})
            GROUP BY day
        """,
        "defects": f"""
            SELECT status, count(*) AS defects
            FROM equipment_defect
            WHERE NOT is_deleted AND equipment_id IN ({_SELECTED_EQUIPMENT_SQL})
            GROUP BY status
        """,
    },
    (
        *_DATE_PARAMETERS,
        Parameter(
            "facility_name", str, default=ALL, choices_query=_FACILITY_CHOICES_SQL
        ),
    ),
)
