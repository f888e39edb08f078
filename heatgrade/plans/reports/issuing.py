"""Publish numbered reports and record report requests in the register table.

<output_dir>/<report>/<first day>_<last day>_<number>/   versioned results and request metadata
<output_dir>/register/                                   one row per request
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any, Literal, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.collation import CODE_POINT, Alphabet
from heatgrade.operators.access import Scope, get_visible_scope
from heatgrade.operators.joins import attach, union_all
from heatgrade.operators.protocols import SharedResults
from heatgrade.parameters import (
    ALL,
    ParameterError,
    Role,
    check_not_blank,
    check_type,
    job,
)
from heatgrade.period import Period
from heatgrade.plans.reports.act import act_results
from heatgrade.plans.reports.duplicates import duplicates_results
from heatgrade.plans.reports.graded import graded_results
from heatgrade.plans.reports.history import (
    HistoryForm,
    express_results,
    history_results,
)
from heatgrade.plans.reports.publishing import (
    RequestMetadata,
    describe_request,
    get_partition_column,
    publish_by_plant,
    publish_all,
)
from heatgrade.plans.reports.sharing import share, get_enclosing_period
from heatgrade.plans.reports.work_record import work_results
from heatgrade.session import run_concurrently, memoize
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.scratch import cleaning_up
from heatgrade.sources.sinks import FileFormat, path_key
from heatgrade.sources.tables import Tables

PUBLISHED, REFUSED = "PUBLISHED", "REFUSED"

_FLEET_REPORT = "work_control"
_PLANT_REPORTS = {
    "graded_protocol": graded_results,
    "history_protocol": history_results,
    "express_protocol": express_results,
    "duplicates_report": duplicates_results,
    "service_act": act_results,
}

# Request options supported by each report type.
_AREA_OPTIONS = ("facility", "folder", "alphabet")
_OPTIONS_BY_REPORT = {
    "graded_protocol": ("include_developing", "alphabet", "print_ready", "debug"),
    "history_protocol": (*_AREA_OPTIONS, "history_as"),
    "express_protocol": (*_AREA_OPTIONS, "history_as"),
    "duplicates_report": _AREA_OPTIONS,
}

# Optional request fields that describe the thermal camera, mapped to their Spark SQL types.
_CAMERA_FIELD_TYPES = {
    "camera_type": "string",
    "camera_serial": "string",
    "certificate": "string",
    "certificate_valid_until": "date",
}

REGISTER_SCHEMA = """
    report string, plant_name string, document_number string, requester_id bigint,
    period_start date, period_end date, camera_type string, camera_serial string,
    certificate string, certificate_valid_until date, status string, data_rows bigint"""
_REGISTER_KEY = (
    "report",
    "plant_name",
    "document_number",
    "period_start",
    "period_end",
)


@dataclass(frozen=True)
class ReportRequest:
    """A request for one report on one plant; `work_control` is fleet-wide and takes no plant name.

    The fields from `include_developing` onward are options of the individual report jobs.
    """

    report: Literal[(*_PLANT_REPORTS, _FLEET_REPORT)]
    requester: int | Role
    period: Period
    document_number: str
    plant_name: str | None = None
    camera_type: str | None = None
    camera_serial: str | None = None
    certificate: str | None = None
    certificate_valid_until: date | None = None
    include_developing: bool = False
    facility: str = ALL
    folder: str = ALL
    alphabet: Alphabet = CODE_POINT
    history_as: HistoryForm = "arrays"
    print_ready: bool = False
    debug: bool = False

    def __post_init__(self) -> None:
        for name, expected_type in get_type_hints(ReportRequest).items():
            check_type(name, getattr(self, name), expected_type)
        check_not_blank(document_number=self.document_number)
        if (self.plant_name is None) != (self.report == _FLEET_REPORT):
            raise ParameterError(
                f"every report but {_FLEET_REPORT} is for one plant_name"
            )
        if (
            self.report == "express_protocol"
            and self.period.first_day != self.period.last_day
        ):
            raise ParameterError("the period of an express_protocol is a single day")
        for name in set().union(*_OPTIONS_BY_REPORT.values()) - set(self.choices):
            if getattr(self, name) != getattr(ReportRequest, name):
                raise ParameterError(f"{self.report} has no choice {name}")

    @classmethod
    def from_json(cls, text: str) -> "ReportRequest":
        """Parse a request from a JSON object. `period` uses the format of `Period.parse`."""
        fields = {
            name: getattr(cls, name, None) for name in get_type_hints(cls)
        } | json.loads(text)
        parsers = {
            "period": Period.parse,
            "certificate_valid_until": date.fromisoformat,
        }
        parsed = {
            name: parse(fields[name]) for name, parse in parsers.items() if fields[name]
        }
        return cls(**fields | parsed)

    @property
    def choices(self) -> dict[str, Any]:
        """The values of the options supported by this report type."""
        return {
            name: getattr(self, name)
            for name in _OPTIONS_BY_REPORT.get(self.report, ())
        }

    @property
    def location(self) -> str:
        """The report's path, relative to the output directory."""
        date_range = f"{self.period.first_day}_{self.period.last_day}"
        return f"{self.report}/{date_range}_{path_key(self.document_number)}"


@job
def report_register(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[ReportRequest],
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Publish the requested reports, upsert their register entries, and return the stored register.

    Repeating a request, in this run or a later one, overwrites its report and register entry. A
    request for a plant name the requester cannot access is refused without affecting the others.
    The refusal is recorded unless the report is already published, as it must not hide that report.

    Protocols for the same equipment and contiguous periods share a single scan of the tables.
    """
    tables = Tables(spark, data_dir)
    register = KeyedTable(
        spark, f"{output_dir}/register", REGISTER_SCHEMA, _REGISTER_KEY
    )
    scopes = {
        requester: get_visible_scope(tables, requester)
        for requester in {r.requester for r in requests}
    }

    def is_authorised(request: ReportRequest) -> bool:
        return request.plant_name in (None, *scopes[request.requester].plants.values())

    # Deduplicate to the last request per report, preferring authorised requests to refused ones.
    latest_requests = {
        (r.location, r.plant_name): r for r in sorted(requests, key=is_authorised)
    }
    # Group requests that differ only by plant so that they share one pass over the tables.
    groups_by_location = defaultdict(lambda: defaultdict(list))
    for request in latest_requests.values():
        group_key = tuple(
            value for name, value in vars(request).items() if name != "plant_name"
        )
        groups_by_location[request.location][group_key].append(request)
    group_scopes = {
        group[0]: scopes[group[0].requester].narrowed_to([r.plant_name for r in group])
        for groups in groups_by_location.values()
        for group in groups.values()
    }
    shared_builders = _plan_shared_results(tables, group_scopes)

    def publish_location(location: str) -> DataFrame:
        report_dir = f"{output_dir}/{location}"
        return union_all(
            _publish_request_group(
                tables,
                group_scopes[group[0]],
                group,
                shared_builders.get(group[0]),
                report_dir,
                file_format,
            )
            for group in groups_by_location[location].values()
        )

    if groups_by_location:
        with cleaning_up():
            entries_df = union_all(
                run_concurrently(spark, publish_location, groups_by_location)
            )
        published_df = register.read().filter(F.col("status") == PUBLISHED)
        published_keys_df = published_df.select(
            *_REGISTER_KEY, F.lit(True).alias("was_published")
        )
        should_upsert = (F.col("status") == PUBLISHED) | F.isnull("was_published")
        entries_df = attach(entries_df, published_keys_df, _REGISTER_KEY).filter(
            should_upsert
        )
        register.commit(register.next_batch(), entries_df)
    return register.read()


def _plan_shared_results(
    tables: Tables, request_scopes: Mapping[ReportRequest, Scope]
) -> dict[ReportRequest, Callable[[], SharedResults]]:
    """Map each request that can share intermediate results to a memoized builder for them."""
    requests_by_area = defaultdict(list)
    shared_builders = {}
    for request, scope in request_scopes.items():
        if request.report in _OPTIONS_BY_REPORT and scope.plants:
            requests_by_area[
                frozenset(scope.plants), request.facility, request.folder
            ].append(request)
    for (plants, *area), requests in requests_by_area.items():
        for group in _group_contiguous_requests(requests, tables):
            # Reports of only severe findings filter before any shuffle; sharing would lose that.
            needs_all_findings = any(
                r.report != "graded_protocol" or r.include_developing for r in group
            )
            if len(group) > 1 and needs_all_findings:
                periods = [r.period for r in group]
                history_periods = [r.period for r in group if "history_as" in r.choices]
                scope_args = (tables.of_plants(plants), request_scopes[group[0]], *area)
                shared_builders |= dict.fromkeys(
                    group,
                    memoize(partial(share, *scope_args, periods, history_periods)),
                )
    return shared_builders


def _group_contiguous_requests(
    requests: Sequence[ReportRequest], tables: Tables
) -> list[list[ReportRequest]]:
    """Group requests whose periods overlap or are adjacent.

    For ingested (bucketed) tables the periods must overlap, since other months are stored in
    separate files.
    """
    groups = []
    max_gap_days = 0 if tables.is_bucketed else 1
    for request in sorted(requests, key=lambda r: r.period.first_day):
        group_period = (
            get_enclosing_period(r.period for r in groups[-1]) if groups else None
        )
        if (
            group_period
            and (request.period.first_day - group_period.last_day).days <= max_gap_days
        ):
            groups[-1].append(request)
        else:
            groups.append([request])
    return groups


def _publish_request_group(
    tables: Tables,
    scope: Scope,
    requests: Sequence[ReportRequest],
    shared_builder: Callable[[], SharedResults] | None,
    report_dir: str,
    file_format: FileFormat,
) -> DataFrame:
    """Publish requests that differ only by plant and return their register entries."""
    spark, first_request = tables.spark, requests[0]
    plant_names = [request.plant_name for request in requests]
    metadata = _build_request_metadata(first_request, scope.requester_id)
    row_count = F.count("*").alias("data_rows")

    if first_request.report == _FLEET_REPORT:
        builders = work_results(tables, first_request.period)
        data_df = publish_all(spark, builders, metadata, report_dir, file_format)[
            "data"
        ]
        entry_columns = {
            "plant_name": F.lit(None).cast("string"),
            "status": F.lit(PUBLISHED),
        }
        return data_df.agg(row_count).withColumns(metadata | entry_columns)

    entries_df = (
        spark.range(1)
        .withColumn("plant_name", F.explode(F.lit(plant_names)))
        .withColumns(metadata)
    )
    if not scope.plants:
        return entries_df.withColumns(
            {"status": F.lit(REFUSED), "data_rows": F.lit(None)}
        )
    scoped_tables = tables.of_plants(scope.plants)
    options = first_request.choices | (
        {"shared": shared_builder()} if shared_builder else {}
    )
    builders = _PLANT_REPORTS[first_request.report](
        scoped_tables, scope, first_request.period, **options
    )
    data_df = publish_by_plant(
        spark, scope, builders, metadata, report_dir, file_format
    )["data"]
    counts_df = data_df.groupBy(
        F.col(get_partition_column(data_df)).alias("plant_name")
    ).agg(row_count)
    is_authorised = F.col("plant_name").isin(list(scope.plants.values()))
    return entries_df.join(counts_df, "plant_name", "left").withColumns(
        {
            "status": F.when(is_authorised, PUBLISHED).otherwise(REFUSED),
            "data_rows": F.when(is_authorised, F.zeroifnull("data_rows")),
        }
    )


def _build_request_metadata(
    request: ReportRequest, requester_id: int | None
) -> RequestMetadata:
    return describe_request(
        request.period,
        report=request.report,
        document_number=request.document_number,
        requester_id=F.lit(requester_id).cast("long"),
        **{
            name: F.lit(getattr(request, name)).cast(data_type)
            for name, data_type in _CAMERA_FIELD_TYPES.items()
        },
        **request.choices,
    )
