"""Reports on open defects registered more than once for the same equipment and unit."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.collation import CODE_POINT, Alphabet
from heatgrade.functions.load import rise
from heatgrade.functions.names import unit_or_placeholder
from heatgrade.operators.access import Scope, open_authorised_tables
from heatgrade.operators.defects import UNIT_KEY, find_duplicated_defects
from heatgrade.operators.equipment import get_equipment_in_scope
from heatgrade.operators.images import IMAGE_ARRAYS, image_keys
from heatgrade.operators.ordering import with_row_number_materialized
from heatgrade.operators.protocols import (
    EQUIPMENT_ORDER,
    NO_SHARED_RESULTS,
    SharedResults,
)
from heatgrade.operators.readings import get_findings_in_period, with_inspector
from heatgrade.parameters import ALL, Role, job
from heatgrade.period import Period
from heatgrade.plans.reports.publishing import (
    ResultBuilders,
    describe_request,
    publish_by_plant,
)
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import FileFormat
from heatgrade.sources.tables import Tables

COLUMNS = (
    "step_id",
    "defect_id",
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
    "t_max",
    "t_excess",
    "measured_current",
    "nominal_current",
    "t_observed_excess",
    "equipment_type_name",
    "is_panel",
    "inspector_name",
    "inspection_date",
)


@job
def duplicate_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open defects that share their equipment and exact unit name with another."""
    return find_duplicated_defects(
        Tables(spark, data_dir)["equipment_defect"]
    ).selectExpr("defect_id", *UNIT_KEY, "detected_at", "open_defects AS group_size")


@job
def duplicates_report(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    facility: str = ALL,
    folder: str = ALL,
    alphabet: Alphabet = CODE_POINT,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Publish the findings in a period whose open defect was registered more than once.

    Duplicates are detected across all dates, so the report may contain only one of a pair. The
    period includes the midnight after its last day. Raises `AccessDenied` if the requester cannot
    access a requested plant. Writes `data` and `request` per plant name and returns `data`.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    options = {"facility": facility, "folder": folder, "alphabet": alphabet}
    builders = duplicates_results(tables, scope, period, **options)
    request = describe_request(period, **options)
    return publish_by_plant(spark, scope, builders, request, output_dir, file_format)[
        "data"
    ]


def duplicates_results(
    tables: Tables,
    scope: Scope,
    period: Period,
    facility: str = ALL,
    folder: str = ALL,
    alphabet: Alphabet = CODE_POINT,
    shared: SharedResults = NO_SHARED_RESULTS,
) -> ResultBuilders:
    """Return the result builders for `duplicates_report`, keyed by result name."""
    equipment = get_equipment_in_scope(tables, scope, facility, folder)
    build_rows = partial(
        duplicate_rows,
        tables,
        equipment,
        period,
        alphabet,
        shared.findings,
        shared.images,
    )
    return {"data": lambda: build_rows().drop("equipment_id")}


def duplicate_rows(
    tables: Tables,
    equipment: DataFrame,
    period: Period,
    alphabet: Alphabet,
    gathered: DataFrame | None = None,
    images: DataFrame | None = None,
) -> DataFrame:
    """Build the numbered report rows for the given equipment, including `equipment_id`.

    Pass the output of `materialize_image_keys` as `images` to avoid reading the image table.
    """
    period_filter = Period.through_next_midnight
    findings = get_findings_in_period(
        tables,
        equipment,
        period,
        period_filter,
        only_duplicated=True,
        gathered=gathered,
    )
    base_columns = [name for name in COLUMNS if name not in IMAGE_ARRAYS]
    rows = materialize(
        with_inspector(findings, tables)
        .withColumns(
            {
                "unit_name": unit_or_placeholder(),
                "t_observed_excess": rise(),
                "inspector_name": F.col("full_name"),
                "inspection_date": F.col("inspected_at"),
            }
        )
        .select("plant_name", "equipment_id", *base_columns, "image_ids")
    )
    numbered = with_row_number_materialized(
        rows, ["plant_name"], EQUIPMENT_ORDER, alphabet
    )
    step_images = image_keys(rows, tables) if images is None else images
    with_images = numbered.join(step_images, "step_id", "left")
    return with_images.select("plant_name", "row_no", *COLUMNS, "equipment_id")
