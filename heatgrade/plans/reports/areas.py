"""Batch generation of protocols for many facilities and folders, with an index of all reports.

The findings, their images and each area's equipment are materialized once. Each report type is
built from them at plant level and then fanned out to the areas. The number of Spark jobs does not
depend on the number of reports.

Each edition of the output folder contains the `index` and one result per report type. That result
is partitioned by plant and sorted by `report_key`, so `read_area_report` skips most unrelated data.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Literal, get_type_hints

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrade.functions.collation import CODE_POINT, RUSSIAN, Alphabet
from heatgrade.functions.grading import is_severe
from heatgrade.operators.access import Scope, open_authorised_tables
from heatgrade.operators.areas import join_areas_to_equipment
from heatgrade.operators.equipment import get_equipment_in_scope
from heatgrade.operators.joins import attach, union_all
from heatgrade.operators.ordering import with_row_number, with_row_number_materialized
from heatgrade.operators.protocols import materialize_image_keys
from heatgrade.operators.readings import materialize_findings
from heatgrade.parameters import ALL, ParameterError, Role, check_type, job
from heatgrade.period import Period
from heatgrade.plans.reports import duplicates, graded, history
from heatgrade.plans.reports.listings import get_facility_entries, get_folder_options
from heatgrade.plans.reports.publishing import describe_request
from heatgrade.plans.reports.sharing import REQUIRED_COLUMNS
from heatgrade.session import run_concurrently
from heatgrade.sources.editions import Draft, Edition, drafting
from heatgrade.sources.scratch import cleaning_up, materialize
from heatgrade.sources.sinks import FileFormat, with_plant_partition
from heatgrade.sources.tables import Tables

REPORTS = GRADED, HISTORY, DUPLICATES = (
    "graded_protocol",
    "history_protocol",
    "duplicates_report",
)
INDEX = "index"

_REQUEST_SCHEMA = pa.schema(
    dict.fromkeys(["report", "plant_name", "facility", "folder"], pa.string())
    | {"include_developing": pa.bool_()}
)
_INDEX_ORDER = ("plant_name", "facility", "folder", "report", "include_developing")
_PERIOD_COLUMNS = ("period_start", "period_end")

# Adjacent rows share names and histories, so keeping them in one partition improves compression.
_ROWS_PER_STRETCH = 2_000

# Number of output rows that a task can sort in memory without spilling.
_OUTPUT_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class AreaRequest:
    """A request for a plant's graded protocol, or for another of the `REPORTS` on a plant area."""

    report: Literal[REPORTS]
    plant_name: str
    facility: str = ALL
    folder: str = ALL
    include_developing: bool = False

    def __post_init__(self) -> None:
        for name, expected_type in get_type_hints(AreaRequest).items():
            check_type(name, getattr(self, name), expected_type)
        if self.report == GRADED and (self.facility, self.folder) != (ALL, ALL):
            raise ParameterError(
                f"a {GRADED} covers a whole plant, and has no facility or folder"
            )
        if self.report != GRADED and self.include_developing:
            raise ParameterError(f"only a {GRADED} has the choice include_developing")

    @classmethod
    def from_json(cls, text: str) -> "AreaRequest":
        """Parse a request from a JSON object with the same field names."""
        return cls(**{"report": None, "plant_name": None} | json.loads(text))

    def as_row(self) -> dict:
        """Return the request as an index row, with null for options its report type lacks."""
        unused_fields = (
            ["facility", "folder"] if self.report == GRADED else ["include_developing"]
        )
        return asdict(self) | dict.fromkeys(unused_fields)


@job
def area_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    period: Period,
    requests: Sequence[AreaRequest] | None = None,
    alphabet: Alphabet = CODE_POINT,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Publish a report for each request, or by default every report available to the requester.

    Raises `AccessDenied` without writing anything if the requester cannot access a plant name. Each
    request overwrites only the report with the same options and period. Only the requested plants'
    partitions are written, and on an ingested copy only those partitions are read.

    The `index` lists every report in the output folder with its request and `data_rows` count, in
    Russian alphabetical order; `alphabet` sets the collation within the reports. Returns the row
    numbers and ids of this run's reports, with a placeholder row numbered 0 for each empty report.
    """
    plant_names = (
        None if requests is None else [request.plant_name for request in requests]
    )
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    requester_id = F.lit(scope.requester_id).cast("long")
    request_metadata = describe_request(
        period, requester_id=requester_id, alphabet=alphabet
    )

    def publish_reports(report_type: str) -> DataFrame:
        report_requests = keyed_requests.filter(F.col("report") == report_type)
        plants = plants_by_report[report_type]
        build_report = _PLANT_REPORT_BUILDERS[report_type]
        report_scope = scope.narrowed_to(plants)
        plant_findings = all_findings.filter(F.col("plant_name").isin(*plants))
        plant_rows = materialize(
            build_report(tables, report_scope, period, alphabet, plant_findings, images)
        )
        assignments = materialize(
            _assign_rows_to_reports(
                plant_rows, area_members.filter(F.col("report") == report_type)
            )
        )
        report_sizes = materialize(
            assignments.groupBy("report_key").agg(F.count("*").alias("data_rows"))
        )
        (output_row_count,) = report_sizes.agg(F.zeroifnull(F.sum("data_rows"))).first()
        _replace_reports(
            draft,
            report_type,
            report_requests,
            _fan_out_rows(plant_rows, assignments, output_row_count),
            plants,
            file_format,
        )
        return report_sizes

    report_types = [
        r
        for r in REPORTS
        if requests is None or any(r == req.report for req in requests)
    ]
    if not report_types:
        raise ParameterError("requests must not be empty")
    with cleaning_up(), drafting(spark, output_dir) as draft:
        requests_df = (
            _list_available_requests(spark, data_dir, scope)
            if requests is None
            else _rows(spark, requests)
        )
        keyed_requests = materialize(
            _with_report_key(requests_df.distinct().withColumns(request_metadata))
        )
        plants_by_report = _group_plants_by_report(keyed_requests)
        equipment = get_equipment_in_scope(tables, scope)
        all_findings = materialize_findings(tables, equipment, period, REQUIRED_COLUMNS)
        images = (
            materialize_image_keys(tables, all_findings)
            if len(report_types) > 1
            else None
        )
        area_members = _materialize_area_members(
            keyed_requests, equipment.join(all_findings, "equipment_id", "left_semi")
        )
        row_counts = union_all(run_concurrently(spark, publish_reports, report_types))
        index_entries = keyed_requests.join(row_counts, "report_key", "left").fillna(
            0, ["data_rows"]
        )
        index = _replace_index_entries(
            draft, index_entries.withColumn("edition", F.lit(draft.number))
        )
    updated_entries = index.filter(F.col("edition") == draft.number)
    return _read_report_contents(
        draft, updated_entries, report_types, set().union(*plants_by_report.values())
    )


def read_area_report(
    spark: SparkSession, output_dir: str, request: AreaRequest, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return a published report's index entry, which includes its request, and its rows."""
    edition = Edition(spark, output_dir)
    keyed_request = _with_report_key(
        _rows(spark, [request]).withColumns(describe_request(period))
    )
    matches_key = F.col("report_key") == keyed_request.first().report_key
    rows = edition.read(request.report, [request.plant_name]).filter(matches_key)
    return edition.read(INDEX).filter(matches_key), rows.drop(
        "report_key", "equipment_id"
    )


def _list_available_requests(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    """Return all requests allowed by the option lists, which use the names stored on equipment."""
    tables = Tables(spark, data_dir)
    plant_names = scope.names(spark)
    facility_keys = ["plant_name", "facility"]
    facilities = (
        get_facility_entries(tables)
        .toDF(*facility_keys)
        .dropna()
        .distinct()
        .join(plant_names, "plant_name")
    )
    folders = (
        get_folder_options(tables["equipment"])
        .toDF(*facility_keys, "folder", "id")
        .dropna()
    )
    areas = union_all(
        [
            facilities.withColumn("folder", F.lit(ALL)),
            facilities.join(folders, facility_keys),
        ]
    )
    severity_options = plant_names.withColumn(
        "include_developing", F.explode(F.lit([False, True]))
    )
    available_requests = [
        severity_options.withColumn("report", F.lit(GRADED)),
        areas.withColumn("report", F.explode(F.lit([HISTORY, DUPLICATES]))),
    ]
    return union_all(available_requests).select(*_REQUEST_SCHEMA.names)


def _rows(spark: SparkSession, requests: Sequence[AreaRequest]) -> DataFrame:
    rows = [request.as_row() for request in requests]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _REQUEST_SCHEMA))


def _with_report_key(requests: DataFrame) -> DataFrame:
    key_json = F.to_json(
        F.struct(*_REQUEST_SCHEMA.names, *_PERIOD_COLUMNS),
        {"ignoreNullFields": "false"},
    )
    return requests.withColumn("report_key", F.left(F.sha2(key_json, 256), F.lit(32)))


def _group_plants_by_report(requests: DataFrame) -> defaultdict[str, set[str]]:
    plants_by_report = defaultdict(set)
    for report_type, plant_name in (
        requests.select("report", "plant_name").distinct().collect()
    ):
        plants_by_report[report_type].add(plant_name)
    return plants_by_report


def _build_graded_report(
    tables: Tables,
    scope: Scope,
    period: Period,
    alphabet: Alphabet,
    found: DataFrame,
    images: DataFrame | None,
) -> DataFrame:
    report_findings = graded.listed_findings(
        tables, scope, period, include_developing=True, gathered=found
    )
    return graded.build_graded_rows(tables, report_findings, alphabet, images)


def _build_history_report(
    tables: Tables,
    scope: Scope,
    period: Period,
    alphabet: Alphabet,
    found: DataFrame,
    images: DataFrame | None,
) -> DataFrame:
    report_findings = history.listed_findings(
        tables, get_equipment_in_scope(tables, scope), period, found
    )
    earlier_readings = history.get_earlier_readings(
        tables, scope, report_findings, before=period.first_day
    )
    rows = history.build_finding_rows(tables, report_findings, period, alphabet, images)
    return history.with_history(rows, earlier_readings)


def _build_duplicates_report(
    tables: Tables,
    scope: Scope,
    period: Period,
    alphabet: Alphabet,
    found: DataFrame,
    images: DataFrame | None,
) -> DataFrame:
    equipment = get_equipment_in_scope(tables, scope)
    return duplicates.duplicate_rows(tables, equipment, period, alphabet, found, images)


_PLANT_REPORT_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    GRADED: _build_graded_report,
    HISTORY: _build_history_report,
    DUPLICATES: _build_duplicates_report,
}


def _materialize_area_members(requests: DataFrame, equipment: DataFrame) -> DataFrame:
    """Materialize every `equipment_id` in each request's area, partitioned by `report`."""
    columns = [
        "report_key",
        "plant_name",
        "include_developing",
        "equipment_id",
        "report",
    ]
    return materialize(
        join_areas_to_equipment(requests, equipment).select(*columns), "report"
    )


def _assign_rows_to_reports(
    plant_rows: DataFrame, area_members: DataFrame
) -> DataFrame:
    """Map each `report_key` to the `plant_name` and row number (`place`) of its `plant_rows`."""
    is_mild = (
        ~is_severe() if "criticality_numeric" in plant_rows.columns else F.lit(False)
    )
    row_positions = plant_rows.select(
        "equipment_id", F.col("row_no").alias("place"), is_mild.alias("is_mild")
    )
    return (
        attach(row_positions, area_members, ["equipment_id"], "inner")
        .filter("NOT is_mild OR include_developing")
        .select("report_key", "plant_name", "place")
    )


def _fan_out_rows(
    plant_rows: DataFrame, assignments: DataFrame, output_row_count: int
) -> DataFrame:
    """Replicate each of `plant_rows` for its assigned reports, with a per-report `row_no`.

    Each row is shuffled once, together with adjacent rows, and exploded afterwards. A join would
    scatter adjacent rows across partitions and size its tasks without regard to `output_row_count`.
    """
    row_numbers = with_row_number_materialized(
        assignments, ["report_key"], ["place"]
    ).select("plant_name", "place", F.struct("report_key", "row_no").alias("copy"))
    parallelism = plant_rows.sparkSession.sparkContext.defaultParallelism
    source_row_window = Window.partitionBy("place", "stretch", "plant_name")
    return (
        union_all([plant_rows.withColumnRenamed("row_no", "place"), row_numbers])
        .withColumn("stretch", F.floor(F.col("place") / _ROWS_PER_STRETCH))
        .repartition(
            max(parallelism, output_row_count // _OUTPUT_ROWS_PER_TASK + 1),
            "stretch",
            "plant_name",
        )
        .withColumn("copies", F.collect_list("copy").over(source_row_window))
        .filter(F.isnull("copy"))
        .select(
            "plant_name",
            F.inline("copies"),
            *plant_rows.drop("plant_name", "row_no").columns,
        )
    )


def _replace_reports(
    draft: Draft,
    report_type: str,
    requests: DataFrame,
    rows: DataFrame,
    plants: set[str],
    file_format: FileFormat,
) -> None:
    """Overwrite the given plants' partitions, preserving their other reports of this type."""
    if report_type in draft.results:
        rows = rows.unionByName(
            draft.read(report_type, plants).join(requests, "report_key", "anti")
        )
    draft.withdraw(report_type, plants=plants)
    partitioned_rows = with_plant_partition(rows, "plant_name", "report_key")
    draft.add(report_type, partitioned_rows, file_format=file_format, plants=plants)


def _replace_index_entries(draft: Draft, entries: DataFrame) -> DataFrame:
    if INDEX in draft.results:
        unchanged_entries = draft.read(INDEX).join(entries, "report_key", "left_anti")
        entries = entries.unionByName(unchanged_entries.drop("row_no"))
    return draft.replace(
        INDEX, with_row_number(entries, [], [*_INDEX_ORDER, *_PERIOD_COLUMNS], RUSSIAN)
    )


def _read_report_contents(
    edition: Edition, entries: DataFrame, report_types: Sequence[str], plants: set[str]
) -> DataFrame:
    def read_row_ids(report_type: str) -> DataFrame:
        work_log_expr = (
            "work_log_id" if report_type == HISTORY else "string(NULL) AS work_log_id"
        )
        return edition.read(report_type, plants).selectExpr(
            "report_key", "row_no", "step_id", work_log_expr
        )

    requests = entries.select("report_key", *_REQUEST_SCHEMA.names)
    rows = attach(
        union_all(map(read_row_ids, report_types)), requests, ["report_key"], "inner"
    )
    empty_reports = entries.filter("data_rows = 0").selectExpr(
        *_REQUEST_SCHEMA.names, "0L AS row_no"
    )
    return union_all([empty_reports, rows.drop("report_key")])
