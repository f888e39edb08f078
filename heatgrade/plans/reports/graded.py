"""The graded protocol: defects that need repair, ordered by descending severity."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatgrade.functions.collation import CODE_POINT, Alphabet
from heatgrade.operators.access import Scope, open_authorised_tables
from heatgrade.operators.equipment import get_equipment_in_scope
from heatgrade.operators.images import IMAGE_ARRAYS, image_keys
from heatgrade.operators.ordering import with_row_number_materialized
from heatgrade.operators.protocols import (
    NO_SHARED_RESULTS,
    SEVERITY_ORDER,
    SharedResults,
    get_protocol_findings,
)
from heatgrade.operators.readings import with_inspector
from heatgrade.parameters import Role, job
from heatgrade.period import Period
from heatgrade.plans.reports.coverage import (
    dates_inspected,
    get_header_inspections,
    summary_by_visit,
)
from heatgrade.plans.reports.header import build_header_rows
from heatgrade.plans.reports.layout import build_printed_rows, build_grade_trace
from heatgrade.plans.reports.publishing import (
    ResultBuilders,
    describe_request,
    publish_by_plant,
)
from heatgrade.session import memoize
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import FileFormat
from heatgrade.sources.tables import Tables

COLUMNS = (
    "step_id",
    "full_equipment_name",
    "defect_type_name",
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
    "t_max",
    "t_excess",
    "measured_current",
    "nominal_current",
    "load_factor",
    "t_observed_excess",
    "equipment_type_name",
    "is_panel",
    "full_name",
    "t_sticker_min",
    "load_factor_range",
    "t_observed_excess_100",
    "t_observed_excess_50",
    "t_observed_excess_medium_fallback",
    "criticality_sticker_numeric",
    "criticality_load_numeric",
    "t_sticker_excess",
    "t_thermal_excess",
    "t_over_max_excess",
    "criticality_numeric",
    "criticality",
    "criticality_sort",
)


@job
def graded_protocol(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    include_developing: bool = False,
    alphabet: Alphabet = CODE_POINT,
    print_ready: bool = False,
    debug: bool = False,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Publish each plant's defects that need repair, most severe first, with images and inspector.

    `plant_names` defaults to all plants the requester can access. Raises `AccessDenied` if the
    requester cannot access a requested plant. Writes `data`, `inspection_dates`,
    `inspection_summary` and `request` per plant name and returns `data`. `print_ready` adds the
    `header` and the formatted `body`, and `debug` adds a `trace` of every grade, all built from
    the same findings.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    options = {
        "include_developing": include_developing,
        "alphabet": alphabet,
        "debug": debug,
    }
    builders = graded_results(tables, scope, period, print_ready=print_ready, **options)
    request = describe_request(period, **options)
    return publish_by_plant(spark, scope, builders, request, output_dir, file_format)[
        "data"
    ]


def graded_results(
    tables: Tables,
    scope: Scope,
    period: Period,
    include_developing: bool = False,
    alphabet: Alphabet = CODE_POINT,
    print_ready: bool = False,
    debug: bool = False,
    shared: SharedResults = NO_SHARED_RESULTS,
) -> ResultBuilders:
    """Return the result builders for `graded_protocol`, keyed by result name."""
    equipment = get_equipment_in_scope(tables, scope)
    get_findings = memoize(
        partial(
            listed_findings, tables, scope, period, include_developing, shared.findings
        )
    )
    inspections = get_header_inspections(tables, period, shared.inspections)
    builders = {
        "data": lambda: build_graded_rows(
            tables, get_findings(), alphabet, shared.images
        ).drop("equipment_id"),
        "inspection_dates": partial(dates_inspected, inspections, equipment),
        "inspection_summary": partial(
            summary_by_visit, tables, equipment, period, alphabet, shared.inspections
        ),
    }
    if print_ready:
        builders["header"] = lambda: build_header_rows(
            tables, scope, period, get_findings(), alphabet
        )
        builders["body"] = lambda: build_printed_rows(tables, get_findings(), alphabet)
    if debug:
        builders["trace"] = lambda: build_grade_trace(get_findings())
    return builders


def listed_findings(
    tables: Tables,
    scope: Scope,
    period: Period,
    include_developing: bool,
    gathered: DataFrame | None = None,
) -> DataFrame:
    """Join `get_protocol_findings` to inspectors and materialize it for reuse across results."""
    findings = get_protocol_findings(
        tables, scope, period, include_developing, gathered
    )
    enriched = with_inspector(findings, tables)
    base_columns = [name for name in COLUMNS if name not in IMAGE_ARRAYS]
    return materialize(
        enriched.select("plant_name", "equipment_id", *base_columns, "image_ids")
    )


def build_graded_rows(
    tables: Tables,
    findings: DataFrame,
    alphabet: Alphabet,
    images: DataFrame | None = None,
) -> DataFrame:
    """Build the numbered protocol rows from `listed_findings`, including `equipment_id`.

    Pass the output of `materialize_image_keys` as `images` to avoid reading the image table.
    """
    numbered = with_row_number_materialized(
        findings, ["plant_name"], SEVERITY_ORDER, alphabet
    )
    step_images = image_keys(findings, tables) if images is None else images
    with_images = numbered.join(step_images, "step_id", "left")
    return with_images.select("plant_name", "row_no", *COLUMNS, "equipment_id")
