"""Protocols that list every finding with its crew and the equipment's earlier readings."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.collation import CODE_POINT, Alphabet
from heatgrade.functions.load import load_factor, rise
from heatgrade.functions.stickers import first_number, sticker_excess
from heatgrade.operators.access import Scope, open_authorised_tables
from heatgrade.operators.equipment import (
    get_all_equipment,
    facilities,
    get_equipment_in_scope,
)
from heatgrade.operators.history import (
    HISTORY_ARRAYS,
    HISTORY_START_DATE,
    get_history_entries,
    collect_history_arrays,
)
from heatgrade.operators.images import IMAGE_ARRAYS, image_keys
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import with_row_number
from heatgrade.operators.protocols import (
    EQUIPMENT_ORDER,
    NO_SHARED_RESULTS,
    SharedResults,
)
from heatgrade.operators.readings import get_findings_in_period, with_inspector
from heatgrade.operators.shifts import (
    CREW_ARRAYS,
    work_log_to_shifts,
    match_to_shifts,
    with_crew,
)
from heatgrade.parameters import ALL, Role, job
from heatgrade.period import Period
from heatgrade.plans.reports.coverage import (
    get_whole_day_inspections,
    dates_inspected,
    get_header_inspections,
    summary_by_equipment,
)
from heatgrade.plans.reports.publishing import (
    ResultBuilders,
    describe_request,
    publish_by_plant,
)
from heatgrade.session import memoize
from heatgrade.sources.schemas import MEASUREMENT_TYPE
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import FileFormat
from heatgrade.sources.tables import Tables

# History is either denormalized into arrays on every finding or published as a separate result.
HistoryForm = Literal["arrays", "entries"]

COLUMNS = (
    "step_id",
    "work_log_id",
    "full_equipment_name",
    "defect_type_name",
    "defect_type_short_name",
    "unit_name",
    "visual_image_ids",
    "thermal_image_ids",
    "is_sticker_present",
    "sticker_name",
    "t_sticker",
    "is_test_ready",
    "t_environment",
    "t_similar_unit",
    "t_observed",
    "is_attention_required",
    "is_resolved",
    "t_max",
    "t_excess",
    "measured_current",
    "nominal_current",
    "load_factor",
    "t_observed_excess",
    "equipment_type_name",
    "is_panel",
    "detected_at",
    "resolved_at",
    "defect_status",
    "full_name_major",
    "position_major",
    *CREW_ARRAYS,
    "started_at",
    *HISTORY_ARRAYS,
    "t_sticker_min",
    "t_sticker_excess",
)
_DEFERRED_COLUMNS = ("work_log_id", *IMAGE_ARRAYS, *CREW_ARRAYS, *HISTORY_ARRAYS)
_BASE_COLUMNS = (
    "plant_name",
    *(name for name in COLUMNS if name not in _DEFERRED_COLUMNS),
)


@job
def history_protocol(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    facility: str = ALL,
    folder: str = ALL,
    history_since: date = HISTORY_START_DATE,
    history_as: HistoryForm = "arrays",
    alphabet: Alphabet = CODE_POINT,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Publish all findings in a period with their defect status, crew and earlier readings.

    A finding appears once per shift that its inspector was leading at the time, or once without a
    crew if no shift matches. Findings with an unknown inspector are dropped. Raises `AccessDenied`
    if the requester cannot access a requested plant. Writes `data`, `inspection_dates`,
    `inspection_summary` and `request` per plant name and returns `data`.

    With `history_as="arrays"`, the equipment's history is repeated on each of its findings, so the
    output grows quadratically for frequently inspected equipment. With `history_as="entries"`,
    `data` has `equipment_id` instead of the arrays, and a separate `history` result has one row
    per earlier reading.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    options = {"facility": facility, "folder": folder, "alphabet": alphabet}
    options |= {"history_since": history_since, "history_as": history_as}
    builders = history_results(tables, scope, period, **options)
    request = describe_request(period, **options)
    return publish_by_plant(spark, scope, builders, request, output_dir, file_format)[
        "data"
    ]


@job
def express_protocol(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    day: date,
    facility: str = ALL,
    folder: str = ALL,
    history_since: date = HISTORY_START_DATE,
    history_as: HistoryForm = "arrays",
    alphabet: Alphabet = CODE_POINT,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Publish the history protocol for a single day.

    Each day is written to its own `day=<day>` directory, so a rerun overwrites only that day.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    period = Period(day, day)
    day_dir = f"{output_dir}/day={day}"
    options = {"facility": facility, "folder": folder, "alphabet": alphabet}
    options |= {"history_since": history_since, "history_as": history_as}
    builders = express_results(tables, scope, period, **options)
    request = describe_request(period, **options)
    return publish_by_plant(spark, scope, builders, request, day_dir, file_format)[
        "data"
    ]


@job
def equipment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START_DATE,
    before: date,
) -> DataFrame:
    """Return earlier defect readings per piece of equipment as parallel arrays, newest first."""
    entries = equipment_history_entries(spark, data_dir, since=since, before=before)
    return collect_history_arrays(entries, ["equipment_id", "plant_id"])


@job
def equipment_history_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = HISTORY_START_DATE,
    before: date,
) -> DataFrame:
    """Return equipment history with one row per reading, for histories too large for one row."""
    tables = Tables(spark, data_dir)
    return get_history_entries(tables, get_all_equipment(tables), since, before)


def history_results(
    tables: Tables,
    scope: Scope,
    period: Period,
    facility: str = ALL,
    folder: str = ALL,
    history_since: date = HISTORY_START_DATE,
    history_as: HistoryForm = "arrays",
    alphabet: Alphabet = CODE_POINT,
    shared: SharedResults = NO_SHARED_RESULTS,
) -> ResultBuilders:
    """Return the result builders for `history_protocol`, keyed by result name.

    The facility and folder filters do not apply to the inspection dates or the summary.
    """
    plant_equipment = get_equipment_in_scope(tables, scope)
    filtered_equipment = get_equipment_in_scope(tables, scope, facility, folder)
    get_findings = memoize(
        partial(listed_findings, tables, filtered_equipment, period, shared.findings)
    )
    inspections = get_header_inspections(tables, period, shared.inspections)

    def build_history() -> DataFrame:
        date_range = {"since": history_since, "before": period.first_day}
        if shared.history is None:
            return get_earlier_readings(tables, scope, get_findings(), **date_range)
        return _filter_earlier_readings(shared.history, get_findings(), **date_range)

    def build_data() -> DataFrame:
        rows = build_finding_rows(
            tables, get_findings(), period, alphabet, shared.images
        )
        return (
            with_history(rows, build_history()).drop("equipment_id")
            if as_arrays
            else rows
        )

    as_arrays = history_as == "arrays"
    return {
        "data": build_data,
        **({} if as_arrays else {"history": build_history}),
        "inspection_dates": partial(dates_inspected, inspections, plant_equipment),
        "inspection_summary": partial(
            summary_by_equipment,
            tables,
            plant_equipment,
            period,
            alphabet,
            shared.inspections,
        ),
    }


def express_results(
    tables: Tables,
    scope: Scope,
    period: Period,
    shared: SharedResults = NO_SHARED_RESULTS,
    **choices: Any,
) -> ResultBuilders:
    """Return the result builders for `express_protocol`, passing `choices` to `history_results`."""
    # The default date filter cuts off at 00:00 on the last day, which is the only day here.
    inspections = get_whole_day_inspections(tables, period, shared.inspections)
    plant_equipment = get_equipment_in_scope(tables, scope)
    return {
        **history_results(tables, scope, period, shared=shared, **choices),
        "inspection_dates": partial(dates_inspected, inspections, plant_equipment),
    }


def listed_findings(
    tables: Tables,
    equipment: DataFrame,
    period: Period,
    gathered: DataFrame | None = None,
) -> DataFrame:
    """Materialize the protocol's findings so image, crew and history lookups cover only them."""
    join_columns = [
        "equipment_id",
        "facility_id",
        "inspector_id",
        "inspected_at",
        "image_ids",
    ]
    findings = get_findings_in_period(tables, equipment, period, gathered=gathered)
    enriched = with_inspector(findings, tables, "inner")
    return materialize(
        enriched.withColumns(_display_columns()).select(*_BASE_COLUMNS, *join_columns)
    )


def build_finding_rows(
    tables: Tables,
    findings: DataFrame,
    period: Period,
    alphabet: Alphabet,
    images: DataFrame | None = None,
) -> DataFrame:
    """Build numbered rows from `listed_findings`, with `equipment_id` instead of history arrays.

    Row numbers, crews and images are computed from key columns only, then joined to the wide rows
    in a single shuffle. Pass the output of `materialize_image_keys` as `images` to avoid reading
    the image table.
    """
    shifts = work_log_to_shifts(tables.until("work_log", period.last_day)).filter(
        (F.col("started_at") < period.end) & (F.col("completed_at") > period.start)
    )
    shift_matches = match_to_shifts(findings, "step_id", shifts).select(
        "step_id", "work_log_id"
    )
    sort_keys = findings.select("plant_name", *EQUIPMENT_ORDER).join(
        shift_matches, "step_id", "left"
    )
    numbered = (
        with_row_number(
            sort_keys, ["plant_name"], [*EQUIPMENT_ORDER, "work_log_id"], alphabet
        )
        .select("step_id", "work_log_id", "row_no")
        .transform(
            attach, with_crew(shifts.select("work_log_id"), tables), ["work_log_id"]
        )
    )
    output_columns = [name for name in COLUMNS if name not in HISTORY_ARRAYS]
    return (
        findings.join(numbered, "step_id")
        .join(
            image_keys(findings, tables) if images is None else images,
            "step_id",
            "left",
        )
        .select("plant_name", "row_no", *output_columns, "equipment_id")
    )


def get_earlier_readings(
    tables: Tables,
    scope: Scope,
    findings: DataFrame,
    *,
    since: date = HISTORY_START_DATE,
    before: date,
) -> DataFrame:
    """Return the `get_history_entries` rows for the equipment in `findings`, per `plant_name`."""
    inspected_equipment = findings.select(
        "equipment_id", "facility_id", "plant_name"
    ).distinct()
    scoped_facilities = scope.restrict(facilities(tables.lookup("plant")))
    matched_equipment = inspected_equipment.join(
        scoped_facilities, ["facility_id", "plant_name"], "left_semi"
    )
    return scope.restrict(
        get_history_entries(tables, matched_equipment, since, before)
    ).drop("plant_id")


def _filter_earlier_readings(
    history: DataFrame, findings: DataFrame, since: date, before: date
) -> DataFrame:
    """Filter a broader `get_earlier_readings` result to the given findings and date range."""
    in_range = history.filter(
        Period(since, before - timedelta(days=1)).whole_days("started_at")
    )
    return attach(
        in_range,
        findings.select("equipment_id").distinct(),
        ["equipment_id"],
        "left_semi",
    )


def with_history(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Join `get_earlier_readings` entries, as arrays per equipment, to `build_finding_rows`."""
    joined = attach(
        rows, collect_history_arrays(entries, ["equipment_id"]), ["equipment_id"]
    )
    return joined.select("plant_name", "row_no", *COLUMNS, "equipment_id")


def _display_columns() -> dict[str, Column]:
    return {
        "load_factor": load_factor(),
        "t_observed_excess": rise(),
        "t_sticker_min": first_number(),
        "t_sticker_excess": sticker_excess(),
        "t_environment": _replace_zero_with_one("t_environment"),
        "t_similar_unit": _replace_zero_with_one("t_similar_unit"),
        "started_at": F.col("inspected_at"),
        "full_name_major": F.col("full_name"),
        "position_major": F.col("position"),
    }


def _replace_zero_with_one(column_name: str) -> Column:
    """Replace a temperature of 0 with 1, because documents treat 0 as missing and hide it.

    Temperature rises are still computed from the original value.
    """
    return (
        F.when(F.col(column_name) == 0, 1)
        .otherwise(F.col(column_name))
        .cast(MEASUREMENT_TYPE)
    )
