"""Export the source tables as one self-contained extract per plant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatgrade.operators.joins import union_all
from heatgrade.parameters import job
from heatgrade.sources.editions import Edition, drafting
from heatgrade.sources.filesystem import Location
from heatgrade.sources.schemas import SCHEMAS
from heatgrade.sources.scratch import cleaning_up, new_folder
from heatgrade.sources.sinks import (
    PLANT_PARTITION_COLUMN,
    create_empty_df,
    folder_key,
    path_key,
)
from heatgrade.sources.tables import EXTRACTED_TABLE, Tables, extracted_path

_EXTRACTS_RESULT = "extracts"


@job
def plant_data_handover(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Write each plant's records and the rows they reference, and return row counts per extract.

    Use `get_extract_folder` to locate an extract. It can be copied anywhere and used as the
    `data_dir` of any job. Soft-deleted rows are included. Values are unchanged, except that
    inspectors' grants for other plants are removed. A rerun replaces all extracts atomically.
    """
    tables = Tables(spark, data_dir)
    # The partition value is expensive, so compute it once per plant and propagate it through joins.
    plants = tables.lookup("plant").select(
        "id", folder_key("id").alias(PLANT_PARTITION_COLUMN)
    )
    with cleaning_up(), drafting(spark, output_dir) as draft:
        extracts = _write_extracts(tables, plants, draft.new_folder(_EXTRACTS_RESULT))
    return union_all(
        _count_rows_per_plant(plants, name, df) for name, df in extracts.items()
    )


def get_extract_folder(spark: SparkSession, output_dir: str, plant_id: str) -> str:
    """Return the path of a plant's extract from the latest export to `output_dir`."""
    return _get_plant_folder(
        Edition(spark, output_dir).folder(_EXTRACTS_RESULT), plant_id
    )


def _get_plant_folder(root: str, plant_id: str) -> str:
    return f"{root}/{PLANT_PARTITION_COLUMN}={path_key(plant_id)}"


def _write_extracts(
    tables: Tables, plants: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Write each table's rows to every plant partition they belong to, and read them back.

    Foreign keys are resolved from the written rows, so no join is computed twice.
    """
    spark, extracts = tables.spark, {}
    folders = [_get_plant_folder(root, row.id) for row in plants.collect()]

    def write_table(table: str, df: DataFrame) -> DataFrame:
        # Jobs that append to the same path share a staging directory, so they must run sequentially.
        _write_partitioned(df, table, root)
        _write_empty_partitions(spark, table, folders)
        extracts[table] = _read_extracts(spark, table, root, folders)
        return extracts[table]

    def get_child_rows(table: str, foreign_key: str, parents: DataFrame) -> DataFrame:
        return tables[table].join(
            parents.select(F.col("id").alias(foreign_key), PLANT_PARTITION_COLUMN),
            foreign_key,
        )

    def get_referenced_rows(
        table: str, *references: tuple[DataFrame, str]
    ) -> DataFrame:
        ids = (
            df.select(F.expr(key_expr).alias("id"), PLANT_PARTITION_COLUMN)
            for df, key_expr in references
        )
        return tables[table].join(union_all(ids).distinct(), "id")

    write_table(
        "plant", tables["plant"].withColumn(PLANT_PARTITION_COLUMN, folder_key("id"))
    )
    equipment = write_table(
        "equipment", get_child_rows("equipment", "plant_id", plants)
    )
    inspections = write_table(
        "inspection", get_child_rows("inspection", "equipment_id", equipment)
    )
    steps = write_table(
        "inspection_step",
        get_child_rows("inspection_step", "inspection_id", inspections),
    )
    defects = get_child_rows("equipment_defect", "equipment_id", equipment)
    write_table(
        "equipment_defect",
        get_referenced_rows("equipment_defect", (defects, "id"), (steps, "defect_id")),
    )
    write_table(
        "defect_type", get_referenced_rows("defect_type", (steps, "defect_type_id"))
    )
    write_table(
        "inspection_image",
        get_referenced_rows("inspection_image", (steps, "explode(image_ids)")),
    )
    control_points = equipment.select(
        F.explode("control_points.id").alias("id"), PLANT_PARTITION_COLUMN
    )
    stickers = write_table(
        "sticker_installation",
        get_child_rows("sticker_installation", "control_point_id", control_points),
    )
    work_logs = write_table("work_log", get_child_rows("work_log", "plant_id", plants))
    work_log_inspectors = write_table(
        "work_log_inspector",
        get_child_rows("work_log_inspector", "work_log_id", work_logs),
    )
    inspectors = get_referenced_rows(
        "inspector",
        *(
            (df, "inspector_id")
            for df in (inspections, stickers, work_logs, work_log_inspectors)
        ),
    )
    plant_grants = F.filter(
        "plant_ids", lambda granted_id: granted_id == F.col("plant_id")
    )
    plant_inspectors = inspectors.join(
        plants.distinct().withColumnRenamed("id", "plant_id"), PLANT_PARTITION_COLUMN
    )
    write_table("inspector", plant_inspectors.withColumn("plant_ids", plant_grants))
    _write_empty_partitions(spark, "plant_reference", folders)
    return extracts


def _write_partitioned(df: DataFrame, name: str, root: str) -> None:
    """Write one table for all plants in a single pass, directly to its final location."""
    projected = df.select(
        *StructType.fromDDL(SCHEMAS[name]).names, PLANT_PARTITION_COLUMN
    )
    rebalanced = projected.hint("rebalance", PLANT_PARTITION_COLUMN).withColumn(
        EXTRACTED_TABLE, F.lit(name)
    )
    rebalanced.write.parquet(root, "append", [PLANT_PARTITION_COLUMN, EXTRACTED_TABLE])


def _write_empty_partitions(spark: SparkSession, name: str, folders: list[str]) -> None:
    """Write a schema-only Parquet file to each extract that has no rows for the table."""
    locations = (Location(spark, extracted_path(folder, name)) for folder in folders)
    missing_locations = [location for location in locations if not location.exists()]
    if missing_locations:
        empty_table_path = new_folder(spark, "empty")
        create_empty_df(spark, SCHEMAS[name]).write.parquet(empty_table_path)
        for destination in missing_locations:
            Location(spark, empty_table_path).copy_to(destination)


def _read_extracts(
    spark: SparkSession, name: str, root: str, folders: list[str]
) -> DataFrame:
    """Read a table from all extracts, including the `PLANT_PARTITION_COLUMN`."""
    schema = f"{SCHEMAS[name]}, {PLANT_PARTITION_COLUMN} string"
    if not folders:
        return create_empty_df(spark, schema)
    paths = [extracted_path(folder, name) for folder in folders]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def _count_rows_per_plant(plants: DataFrame, name: str, df: DataFrame) -> DataFrame:
    """Count a table's rows in each plant's extract."""
    return plants.join(
        df.groupBy(PLANT_PARTITION_COLUMN).count(), PLANT_PARTITION_COLUMN, "left"
    ).select(
        F.col("id").alias("plant_id"),
        F.lit(name).alias("table_name"),
        F.zeroifnull("count").alias("row_count"),
    )
