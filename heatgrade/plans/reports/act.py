"""Jobs for the service act: line items, wording, and late corrections to closed acts."""

from collections.abc import Sequence
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.names import flat_path
from heatgrade.functions.predicates import (
    all_not_null,
    is_completed,
    is_installation,
    is_not_deleted,
)
from heatgrade.functions.times import month_of
from heatgrade.operators.access import Scope, open_authorised_tables
from heatgrade.operators.equipment import get_all_equipment
from heatgrade.operators.joins import union_all
from heatgrade.operators.readings import (
    get_active_inspections,
    join_inspections_and_equipment,
)
from heatgrade.operators.work import at_live_points, row_sticker_count
from heatgrade.parameters import Role, check_not_blank, job
from heatgrade.period import Period
from heatgrade.plans.reports.publishing import (
    PLANT_PARTITION_COLUMN,
    ResultBuilders,
    describe_request,
    publish_by_plant,
)
from heatgrade.session import memoize
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import FileFormat, path_key
from heatgrade.sources.tables import Tables, read_plant_reference

# The services that an act can cover: both, sticker installation only, inspection only.
ServiceType = Literal["Все", "Монтаж", "Осмотр"]
SERVICE_TYPES = BOTH_SERVICES, INSTALLATION_ONLY, INSPECTION_ONLY = get_args(
    ServiceType
)

# Fallback wording record for plants without their own.
DEFAULT_RECORD = "Default"

LINE_COLUMNS = ("equipment_id", "plant_name", "equipment_path", "inspection", "montage")


@job
def service_act(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Count the readings taken and stickers installed per piece of equipment in a period.

    `inspection` counts the steps of completed inspections and `montage` the stickers. Null means
    no such work, and 0 means work with nothing to bill. Raises `AccessDenied` for a plant name
    the requester cannot access. Writes `data` and the `request` per plant name and returns
    `data`. `act_document` publishes these line items together with the act's wording.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    result_builders = act_results(tables, scope, period)
    request = describe_request(period)
    published = publish_by_plant(
        spark, scope, result_builders, request, output_dir, file_format
    )
    return published["data"].drop(PLANT_PARTITION_COLUMN)


def act_results(tables: Tables, scope: Scope, period: Period) -> ResultBuilders:
    """Return the result builders for `service_act`, keyed by result name."""
    return {"data": partial(_build_act_lines, tables, scope, period)}


@job
def act_document(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    act_number: str,
    protocol_number: str,
    service_type: ServiceType,
    wording_file: str | None = None,
    output_dir: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Publish each plant's complete act for one service type and return the cover pages.

    Writes the line items as `data`, the `cover` with wording and totals, the `signatories` and the
    `request` to the path from `get_act_folder`, so a rerun overwrites only the act with the same
    number and service type. Plants with no work still get an act. Raises `AccessDenied` for a plant
    name the requester cannot access.
    """
    check_not_blank(act_number=act_number, protocol_number=protocol_number)
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    document_numbers = {"act_number": act_number, "protocol_number": protocol_number}
    request = describe_request(period, service_type=service_type, **document_numbers)

    acts = _join_reference_records(
        scope.names(spark), _load_reference_records(tables, wording_file), "left"
    )
    signatories = acts.select(
        "plant_name", F.posexplode("signatories").alias("index", "signatory")
    )
    get_line_items = memoize(
        lambda: materialize(_build_act_lines(tables, scope, period))
    )
    result_builders = {
        "data": get_line_items,
        "cover": lambda: _build_cover_pages(
            acts.withColumns(request), get_line_items()
        ),
        "signatories": lambda: signatories.select("plant_name", *_signatory_columns()),
    }
    act_dir = get_act_folder(output_dir, act_number, service_type)
    return publish_by_plant(
        spark, scope, result_builders, request, act_dir, file_format
    )["cover"]


def get_act_folder(output_dir: str, act_number: str, service_type: ServiceType) -> str:
    """Return the directory that `act_document` writes an act to."""
    return f"{output_dir}/act={path_key(act_number)}/service={path_key(service_type)}"


@job
def act_signatories(
    spark: SparkSession,
    data_dir: str,
    *,
    service_types: Sequence[ServiceType] = SERVICE_TYPES,
    wording_file: str | None = None,
) -> DataFrame:
    """Return the service wording and signatories of each plant's act, per service type.

    A plant name without its own record falls back to the default record. Records are read from the
    `plant_reference` table or from `wording_file`, a JSON array.
    """
    tables = Tables(spark, data_dir)
    plant_names = (
        tables["plant"]
        .filter(all_not_null("name"))
        .selectExpr("name AS plant_name")
        .distinct()
    )
    return (
        _join_reference_records(
            plant_names, _load_reference_records(tables, wording_file), "inner"
        )
        .withColumn(
            "service_type", F.explode(F.lit(list(service_types)).cast("array<string>"))
        )
        .select("*", F.posexplode_outer("signatories").alias("index", "signatory"))
        .select(
            "plant_name",
            "service_type",
            "is_default",
            *_wording_columns(),
            *_signatory_columns(),
        )
    )


@job
def act_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving billable work, synced after month end, alongside the billed amounts.

    Returns one row per piece of equipment and month with late work. A reading is late if either it
    or its inspection arrived late.
    """
    tables = Tables(spark, data_dir)
    equipment = get_all_equipment(tables)
    step_counts = (
        tables["inspection_step"]
        .filter(is_not_deleted())
        .groupBy("inspection_id", month_of("synced_at").alias("step_arrival"))
        .agg(F.count("*").alias("inspection"))
    )
    completed_inspections = get_active_inspections(
        tables["inspection"].filter(is_completed() & all_not_null("started_at"))
    )
    readings = step_counts.join(completed_inspections, "inspection_id").select(
        "equipment_id",
        month_of("inspected_at").alias("month"),
        F.greatest("step_arrival", month_of("inspection_synced_at")).alias("arrival"),
        "inspection",
    )
    installations = tables["sticker_installation"].filter(
        is_installation() & all_not_null("installed_at")
    )
    stickers = at_live_points(installations, equipment, "equipment_id").select(
        "equipment_id",
        month_of("installed_at").alias("month"),
        month_of("synced_at").alias("arrival"),
        F.col("count").alias("montage"),
    )
    is_late = F.col("arrival") > F.col("month")
    return (
        readings.unionByName(stickers, allowMissingColumns=True)
        .groupBy("equipment_id", "month")
        .agg(
            *_billed_and_late_sums("inspection", is_late),
            *_billed_and_late_sums("montage", is_late),
            F.bool_or(is_late).alias("has_late_work"),
        )
        .filter("has_late_work")
        .drop("has_late_work")
        .join(equipment, "equipment_id", "left_semi")
    )


def _build_cover_pages(acts: DataFrame, line_items: DataFrame) -> DataFrame:
    totals = line_items.groupBy(F.col(PLANT_PARTITION_COLUMN).alias("plant_name")).agg(
        F.count("*").alias("line_count"),
        F.sum("inspection").alias("total_inspection"),
        F.sum("montage").alias("total_montage"),
    )
    return acts.join(totals, "plant_name", "left").select(
        "plant_name",
        "service_type",
        "act_number",
        "protocol_number",
        "period_start",
        "period_end",
        *_wording_columns(),
        F.coalesce("signatories.position", F.array()).alias("positions"),
        F.coalesce("signatories.full_name", F.array()).alias("full_names"),
        *(F.zeroifnull(name).alias(name) for name in totals.columns[1:]),
    )


def _load_reference_records(tables: Tables, wording_file: str | None) -> DataFrame:
    if wording_file:
        return read_plant_reference(tables.spark, wording_file)
    return tables["plant_reference"]


def _join_reference_records(
    plant_names: DataFrame, records: DataFrame, how: str
) -> DataFrame:
    """Join each `plant_name` to its records, falling back to the defaults with `is_default` set."""
    records = records.withColumnRenamed("plant_name", "record_name")
    join_condition = F.col("plant_name") == F.col("record_name")
    return (
        plant_names.join(
            records.select("record_name").distinct(), join_condition, "left"
        )
        .withColumn("is_default", F.isnull("record_name"))
        .fillna({"record_name": DEFAULT_RECORD})
        .join(records, "record_name", how)
    )


def _wording_columns() -> list[Column]:
    """Return a record's wording columns, null for any service that `service_type` excludes."""
    installation = F.when(F.col("service_type") != INSPECTION_ONLY, F.col("montage"))
    inspection = F.when(F.col("service_type") != INSTALLATION_ONLY, F.col("inspection"))
    return [
        *(
            installation[name].alias(name)
            for name in ("montage_name", "montage_result")
        ),
        *(
            inspection[name].alias(name)
            for name in ("inspection_name", "inspection_result")
        ),
    ]


def _signatory_columns() -> list[Column | str]:
    return [
        (F.col("index") + 1).alias("signatory_no"),
        "signatory.position",
        "signatory.full_name",
    ]


def _build_act_lines(tables: Tables, scope: Scope, period: Period) -> DataFrame:
    # Output is partitioned by the requested plant name but shows the name stored on the equipment.
    equipment = scope.restrict(get_all_equipment(tables), name=PLANT_PARTITION_COLUMN)

    def get_completed_inspections(source: Tables) -> DataFrame:
        return source.during("inspection", period).filter(is_completed())

    def get_active_steps(source: Tables) -> DataFrame:
        return (
            source.steps_inspected_around(period)
            .filter(is_not_deleted())
            .select("inspection_id")
        )

    equipment_ids = equipment.select("equipment_id")
    readings = join_inspections_and_equipment(
        tables,
        get_active_steps,
        get_completed_inspections,
        equipment_ids,
        selective=True,
    )
    installations = tables.during("sticker_installation", period)
    work_items = union_all(
        [
            get_completed_inspections(tables).selectExpr(
                "equipment_id", "0 AS inspection"
            ),
            readings.selectExpr("equipment_id", "1 AS inspection"),
            at_live_points(installations, equipment, "equipment_id").withColumn(
                "montage", row_sticker_count()
            ),
        ]
    )
    return (
        work_items.groupBy("equipment_id")
        .agg(F.sum("inspection").alias("inspection"), F.sum("montage").alias("montage"))
        .filter(all_not_null("inspection") | all_not_null("montage"))
        .join(equipment, "equipment_id")
        .withColumn("equipment_path", flat_path())
        .select(PLANT_PARTITION_COLUMN, *LINE_COLUMNS)
        .hint("rebalance", PLANT_PARTITION_COLUMN)
    )


def _billed_and_late_sums(amount_col: str, is_late: Column) -> list[Column]:
    return [
        F.zeroifnull(F.sum(F.when(condition, F.col(amount_col)))).alias(
            f"{amount_col}_{suffix}"
        )
        for suffix, condition in (("billed", ~is_late), ("late", is_late))
    ]
