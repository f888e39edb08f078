"""Read the normalized inspection database and denormalize it into the source tables.

The database stores facilities, control points, access grants and image links in separate tables.
Nesting each as an array column in its parent row saves downstream jobs a join.
"""

import uuid
from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatgrade.functions.arrays import collect_in_order
from heatgrade.functions.times import start_of_day
from heatgrade.sources.editions import Edition
from heatgrade.sources.filesystem import Location
from heatgrade.sources.schemas import EVENT_TIME_COLUMNS, SCHEMAS
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import table_path

# Fallback `synced_at` date for rows without an event time.
_DEFAULT_SYNC_DATE = date(1970, 1, 1)

# All database relations. Large ones map to the UUID column used to partition their JDBC reads.
RELATIONS = {
    "plant": None,
    "facility": None,
    "defect_type": None,
    "sticker_type": None,
    "inspector": None,
    "inspector_plant_access": "plant_id",
    "equipment": "id",
    "equipment_detailed_view": "id",
    "equipment_control_point": "id",
    "equipment_defect": "id",
    "inspection": "id",
    "inspection_step": "id",
    "image": "id",
    "inspection_image_link": "inspection_step_id",
    "sticker_installation": "control_point_id",
    "work_log": "id",
    "work_log_inspector": "work_log_id",
}

# Maps (parent table, array column) to (child relation, foreign key, element expression).
NESTED_ARRAYS = {
    ("plant", "facilities"): ("facility", "plant_id", "struct(id, name, is_deleted)"),
    ("inspector", "plant_ids"): ("inspector_plant_access", "inspector_id", "plant_id"),
    ("inspection_step", "image_ids"): (
        "inspection_image_link",
        "inspection_step_id",
        "image_id",
    ),
    ("equipment", "control_points"): (
        "equipment_control_point",
        "equipment_id",
        "struct(id, point_count, is_deleted)",
    ),
}


def is_jdbc_url(source: str) -> bool:
    """Return whether `source` is a JDBC URL rather than a folder path."""
    return source.startswith("jdbc:")


def read_snapshot(
    spark: SparkSession, source: str, num_connections: int
) -> dict[str, DataFrame]:
    """Read all relations as DataFrames that return the same rows on every evaluation.

    `source` is an export, a copy maintained by `database_refresh`, or a JDBC URL. Over JDBC each
    relation is fetched once, using `num_connections` connections for the large ones.
    """
    if is_jdbc_url(source):
        jdbc_relations = read_database(spark, source, num_connections)
        return {name: materialize(df) for name, df in jdbc_relations.items()}
    edition = Edition(spark, source)
    if edition.number:
        return {name: edition.read(name) for name in RELATIONS}
    return read_export(spark, source)


def read_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all relations from a folder of Parquet tables.

    Tables named `dump_*` contain multiple relations, each stored as the non-null values of a struct
    column `db_<relation>`. Any other relation is read from its own table.
    """
    dump_tables = [
        name for name in Location(spark, folder).children() if name.startswith("dump_")
    ]
    dump_relations = {
        column.removeprefix("db_"): df.filter(F.isnotnull(column)).select(f"{column}.*")
        for df in (spark.read.parquet(f"{folder}/{name}") for name in dump_tables)
        for column in df.columns
        if column.startswith("db_")
    }
    return {
        name: (
            dump_relations[name]
            if name in dump_relations
            else spark.read.parquet(table_path(folder, name))
        )
        for name in RELATIONS
    }


def read_database(
    spark: SparkSession, url: str, num_connections: int
) -> dict[str, DataFrame]:
    """Read all relations over JDBC, splitting the large ones into `num_connections` partitions.

    The connections do not share a transaction, so point them at a replica or a snapshot that is
    not being written to.
    """
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
    return {
        name: spark.read.jdbc(
            url,
            name,
            predicates=(
                build_uuid_range_predicates(partition_column, num_connections)
                if partition_column
                else None
            ),
            properties=options,
        )
        for name, partition_column in RELATIONS.items()
    }


def build_uuid_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split random UUIDs into equal ranges. Each row matches exactly one."""
    bounds = [
        f"'{uuid.UUID(int=i * 2**128 // num_partitions)}'"
        for i in range(num_partitions)
    ]
    bounded_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [*bounded_predicates, f"{column} >= {bounds[-1]} OR {column} IS NULL"]


def nest_relations(
    relations: Mapping[str, DataFrame], plant_reference: DataFrame
) -> dict[str, DataFrame]:
    """Build the twelve source tables from the relations and the `plant_reference` records.

    Child rows with a null or unmatched foreign key are dropped, since no job could reach them.
    """
    sticker_types = relations["sticker_type"].selectExpr(
        "id AS sticker_type_id", "name AS sticker_name"
    )
    equipment_facilities = relations["equipment"].select("id", "facility_id")
    equipment_details = relations["equipment_detailed_view"].drop("facility_id")
    steps = relations["inspection_step"]
    tables = {
        **relations,
        "plant_reference": plant_reference,
        "equipment": equipment_details.join(equipment_facilities, "id", "left"),
        "inspection_step": steps.join(
            F.broadcast(sticker_types), "sticker_type_id", "left"
        ),
        "inspection_image": relations["image"],
    }
    for (table, column), (relation, foreign_key, item_expr) in NESTED_ARRAYS.items():
        array_agg = collect_in_order("item")["item"].alias(column)
        child_df = (
            relations[relation]
            .dropna(subset=foreign_key)
            .selectExpr(foreign_key, f"{item_expr} AS item")
        )
        items_by_parent = child_df.groupBy(foreign_key).agg(array_agg)
        tables[table] = tables[table].join(
            items_by_parent.withColumnRenamed(foreign_key, "id"), "id", "left"
        )
    tables |= _with_default_synced_at(tables)
    return {
        name: _cast_to_schema(tables[name], schema) for name, schema in SCHEMAS.items()
    }


def _with_default_synced_at(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add `synced_at` to the tables that lack it, using each row's event time."""
    default_timestamp = start_of_day(_DEFAULT_SYNC_DATE)
    return {
        name: tables[name].withColumn(
            "synced_at", F.coalesce(EVENT_TIME_COLUMNS[name], default_timestamp)
        )
        for name in ("inspection", "inspection_step", "sticker_installation")
        if "synced_at" not in tables[name].columns
    }


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast database types to `schema`. Missing columns are left for ingest validation to report."""
    fields = [field for field in StructType.fromDDL(schema) if field.name in df.columns]
    return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))
