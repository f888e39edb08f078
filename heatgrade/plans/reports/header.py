"""The header of the graded protocol."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.arrays import sort_key
from heatgrade.functions.collation import CODE_POINT, Alphabet, collation_sort_keys
from heatgrade.functions.formatting import format_date
from heatgrade.operators.access import Scope, open_authorised_tables
from heatgrade.operators.equipment import get_equipment_in_scope
from heatgrade.operators.ordering import with_row_number
from heatgrade.operators.protocols import SEVERITY_ORDER, get_protocol_findings
from heatgrade.operators.readings import with_inspector
from heatgrade.parameters import Role, job
from heatgrade.period import Period
from heatgrade.plans.reports.coverage import (
    get_visit_weighted_coverage,
    dates_inspected,
    get_header_inspections,
)
from heatgrade.sources.tables import Tables

LIST_SEPARATOR = ", "


@job
def protocol_header(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    include_developing: bool = False,
    alphabet: Alphabet = CODE_POINT,
) -> DataFrame:
    """Return each plant's graded protocol header: equipment types, inspectors, totals and dates.

    Totals come from the coverage by visit, falling back to finding counts if there is no coverage.
    A protocol with no findings shows only its dates. If it has no inspection dates, the period is
    shown instead.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    findings = get_protocol_findings(tables, scope, period, include_developing)
    return build_header_rows(
        tables, scope, period, with_inspector(findings, tables), alphabet
    )


def build_header_rows(
    tables: Tables,
    scope: Scope,
    period: Period,
    findings: DataFrame,
    alphabet: Alphabet,
) -> DataFrame:
    """Build the `protocol_header` rows from `findings`, which must include inspector columns."""
    equipment = get_equipment_in_scope(tables, scope)
    plants = scope.restrict(tables["plant"].selectExpr("id AS plant_id"))
    coverage = (
        get_visit_weighted_coverage(tables, equipment, period)
        .groupBy("plant_name")
        .agg(
            F.zeroifnull(F.sum("total_point_count")).alias("points"),
            F.zeroifnull(F.sum("total_sticker_count")).alias("stickers"),
        )
    )
    summary = (
        _summarise_findings(findings, alphabet)
        .join(coverage, "plant_name", "left")
        .selectExpr(
            "plant_name",
            "equipment_types",
            "inspectors",
            "coalesce(points, findings) AS total_points",
            "coalesce(stickers, findings_with_sticker) AS total_stickers",
        )
    )
    formatted_dates = F.transform(
        F.sort_array(F.collect_list("inspection_date")), format_date
    )
    dates = (
        dates_inspected(get_header_inspections(tables, period), equipment)
        .groupBy("plant_name")
        .agg(F.array_join(formatted_dates, LIST_SEPARATOR).alias("dates_text"))
    )
    return (
        plants.select("plant_name")
        .distinct()
        .join(summary, "plant_name", "left")
        .join(dates, "plant_name", "left")
        .fillna({"dates_text": f"{period.first_day} — {period.last_day}"})
    )


def _summarise_findings(findings: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Aggregate finding counts, equipment types and inspector names per plant.

    Both lists are ordered by first occurrence and deduplicated case-insensitively, keeping the
    first spelling. First occurrences are numbered beforehand, so the per-plant aggregation only
    collects (row number, value) pairs.
    """
    sort_keys = collation_sort_keys(findings, SEVERITY_ORDER, alphabet)
    sort_columns = {f"order_{index}": key for index, key in enumerate(sort_keys)}
    first_occurrences = (
        findings.withColumns(sort_columns)
        .unpivot(
            ["plant_name", "is_sticker_present", *sort_columns],
            ["equipment_type_name", "full_name"],
            "source",
            "value",
        )
        .groupBy("plant_name", "source", F.lower("value"))
        .agg(
            F.min(sort_key(*sort_columns, "value")).alias("first"),
            F.count("*").alias("findings"),
            F.count_if("is_sticker_present").alias("with_sticker"),
        )
    )
    is_equipment_type = F.col("source") == "equipment_type_name"
    is_inspector_name = ~is_equipment_type & (F.col("first.value") != "")
    equipment_types, inspector_names = (
        F.sort_array(
            F.collect_list(F.when(condition, F.struct("row_no", "first.value")))
        )["value"]
        for condition in (is_equipment_type, is_inspector_name)
    )
    numbered = with_row_number(first_occurrences, ["plant_name"], ["first"])
    return numbered.groupBy("plant_name").agg(
        equipment_types.alias("equipment_types"),
        F.array_join(inspector_names, LIST_SEPARATOR).alias("inspectors"),
        F.sum(F.when(is_equipment_type, F.col("findings"))).alias("findings"),
        F.sum(F.when(is_equipment_type, F.col("with_sticker"))).alias(
            "findings_with_sticker"
        ),
    )
