"""Data quality checks for duplicate and misassigned records in the defect register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.names import unit_key
from heatgrade.functions.predicates import all_not_null, is_not_deleted, is_open
from heatgrade.operators.defects import (
    find_duplicated_defects,
    filter_open_unit_defects,
)
from heatgrade.operators.graphs import connected_components, build_star_edges
from heatgrade.operators.joins import attach
from heatgrade.operators.readings import findings
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables


@job
def duplicate_defects_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate open defects that exact matching misses due to unit name spelling variants."""
    group_keys = ["equipment_id", "unit_key"]
    defects = filter_open_unit_defects(Tables(spark, data_dir)["equipment_defect"])
    keyed_defects = defects.withColumn("unit_key", unit_key())
    # Count spellings first so that ids are collected only for the reported groups.
    variant_groups = (
        keyed_defects.groupBy(*group_keys)
        .agg(F.count_distinct("unit_name").alias("spellings"))
        .filter("spellings > 1 AND unit_key != ''")
    )
    return (
        attach(keyed_defects, variant_groups, group_keys, "inner")
        .groupBy(*group_keys, "spellings")
        .agg(F.sort_array(F.collect_list("id")).alias("defect_ids"))
    )


@job
def misfiled_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings whose defect is registered to equipment other than the one inspected.

    Protocols list such a reading under one piece of equipment and later show it in the
    history of the other.
    """
    return (
        findings(Tables(spark, data_dir))
        .filter("defect_equipment_id IS DISTINCT FROM equipment_id")
        .select(
            "step_id", "defect_id", "plant_id", "equipment_id", "defect_equipment_id"
        )
    )


@job
def defect_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group open defects into cases if they share a unit or an image, directly or transitively.

    Each case is a connected component identified by its smallest defect id. An unlinked defect
    forms its own case.
    """
    tables = Tables(spark, data_dir)
    defects = tables["equipment_defect"]
    nodes = defects.filter(is_open()).selectExpr("id AS node")
    images = (
        tables["inspection_image"].filter(is_not_deleted()).selectExpr("id AS group")
    )
    defect_images = materialize(
        tables["inspection_step"]
        .filter(is_not_deleted() & all_not_null("defect_id"))
        .selectExpr("defect_id AS node", "image_ids")
        .join(nodes, "node", "left_semi")
        .select("node", F.explode("image_ids").alias("group"))
        .transform(attach, images, ["group"], "left_semi")
        .distinct()
    )
    unit_edges = find_duplicated_defects(defects).selectExpr(
        "defect_id AS a", "first_defect_id AS b"
    )
    return connected_components(
        nodes, unit_edges.unionByName(build_star_edges(defect_images))
    ).selectExpr(
        "node AS defect_id", "component AS case_id", "component_size AS case_size"
    )
