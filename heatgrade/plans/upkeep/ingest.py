"""Ingest the source tables into the storage layout that the other jobs read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.heavy_keys import find_hot_keys
from heatgrade.operators.joins import union_all
from heatgrade.parameters import ParameterError, job
from heatgrade.session import run_concurrently, get_shuffle_partitions
from heatgrade.sources.buckets import Bucketing
from heatgrade.sources.corrected import check_output_is_not_source
from heatgrade.sources.editions import drafting
from heatgrade.sources.filesystem import Location
from heatgrade.sources.filing import (
    PartitionedSources,
    get_partition_columns,
    write_partitioned_table,
)
from heatgrade.sources.relational import is_jdbc_url, nest_relations, read_snapshot
from heatgrade.sources.schemas import BUCKET_KEYS, PARTITION_PLANT, SCHEMAS
from heatgrade.sources.scratch import cleaning_up, materialize
from heatgrade.sources.sinks import create_empty_df, load
from heatgrade.sources.tables import (
    INGESTED_COPY_NAME,
    CORRECTED_TABLE_NAMES,
    Tables,
    read_plant_reference,
    table_path,
    resolve_table_paths,
)
from heatgrade.sources.validation import validate_primary_keys, conform_to_schema

# Each bucket adds a file to hundreds of partitions, and one file costs as much time as thousands of
# rows. To limit small files, a bucket holds as many steps as one task can comfortably join.
STEPS_PER_BUCKET = 5_000_000


@job
def source_ingest(
    spark: SparkSession, data_dir: str, *, buckets: int | None = None, output_dir: str
) -> DataFrame:
    """Validate all source tables, copy them to `output_dir`, and return row counts per table.

    Raises `SourceError` before writing anything if a column is missing or has the wrong
    type, or if an id is null or duplicated. No values are changed and no rows are dropped. The copy
    can be used as the `data_dir` of any job. It is partitioned by plant and month for partition
    pruning, and steps and inspections are bucketed by inspection id so they join without a shuffle.
    Each bucket is one task of that join; `buckets` defaults to one per `STEPS_PER_BUCKET` steps,
    capped at the number of shuffle partitions.

    A rerun replaces all tables atomically, as the directory's next `Edition`. Running jobs keep
    reading the version they started with, and a failed load leaves the previous version current.
    """
    check_output_is_not_source(spark, data_dir, output_dir)
    return ingest(spark, _read_raw_tables(spark, data_dir), output_dir, buckets)


@job
def database_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    wording_file: str | None = None,
    connections: int = 8,
    buckets: int | None = None,
    output_dir: str,
) -> DataFrame:
    """Ingest the seventeen relations of the normalised database, like `source_ingest`.

    `data_dir` is a database snapshot in any form that `read_snapshot` accepts. The database does
    not record arrival times, so event times are used instead: loads are repeatable and never make
    records appear late. The report wording comes from `wording_file`, falling back to the
    directory's `plant_reference` table if there is one.
    """
    plant_reference = create_empty_df(spark, SCHEMAS["plant_reference"])
    if not is_jdbc_url(data_dir):
        check_output_is_not_source(spark, data_dir, output_dir)
        if Location(spark, table_path(data_dir, "plant_reference")).exists():
            plant_reference = Tables(spark, data_dir)["plant_reference"]
    if wording_file:
        plant_reference = read_plant_reference(spark, wording_file)
    with cleaning_up():
        relations = read_snapshot(spark, data_dir, connections)
        nested_tables = nest_relations(relations, plant_reference)
        nested_tables["equipment"] = materialize(nested_tables["equipment"])
        # A step is billed by its inspection's start time, even if it was recorded after month end.
        lacks_synced_at = "synced_at" not in relations["inspection_step"].columns
        return ingest(
            spark,
            nested_tables,
            output_dir,
            buckets,
            steps_arrive_with_inspection=lacks_synced_at,
        )


def ingest(
    spark: SparkSession,
    source_tables: Mapping[str, DataFrame],
    output_dir: str,
    buckets: int | None = None,
    *,
    steps_arrive_with_inspection: bool = False,
) -> DataFrame:
    """Ingest DataFrames from any source, like `source_ingest`.

    The inputs are scanned several times, but for steps only the id and foreign key columns are
    re-read. See `PartitionedSources` for `steps_arrive_with_inspection`.
    """
    if buckets is not None and buckets < 1:
        raise ParameterError("buckets must be at least 1")
    validated = {
        name: conform_to_schema(source_tables[name], name, schema)
        for name, schema in SCHEMAS.items()
    }
    validate_primary_keys(
        {name: df for name, df in validated.items() if "id" in df.columns}
    )
    steps = validated["inspection_step"]
    if buckets is None:
        buckets = min(
            get_shuffle_partitions(spark), steps.count() // STEPS_PER_BUCKET + 1
        )

    def write_table(name: str) -> None:
        table_df = partitioned.tables[name]
        bucketing = None
        if bucket_key := BUCKET_KEYS.get(name):
            hot_keys = (
                [] if bucket_key == "id" else find_hot_keys(validated[name], bucket_key)
            )
            bucketing = Bucketing(
                bucket_key,
                buckets,
                get_partition_columns(partitioned.labelled(table_df)),
                hot_keys,
            )
        write_partitioned_table(
            table_df, ingest_dir, name, bucketing, partitioned.labelled
        )
        if name == "inspection_step":
            # Read as plain files, because a bucketed scan is limited to one task per bucket.
            image_refs = partitioned.labelled(table_df).select(
                "inspection_id", "image_ids", PARTITION_PLANT
            )
            written_steps = load(spark, table_path(ingest_dir, name), image_refs.schema)
            write_partitioned_table(
                partitioned.images(written_steps),
                ingest_dir,
                "inspection_image",
                None,
                partitioned.labelled,
            )

    with cleaning_up(), drafting(spark, output_dir) as draft:
        draft.withdraw(*CORRECTED_TABLE_NAMES.values())
        partitioned = PartitionedSources(validated, steps_arrive_with_inspection)
        ingest_dir = draft.new_folder(INGESTED_COPY_NAME)
        run_concurrently(spark, write_table, partitioned.tables)
    ingested = Tables(spark, ingest_dir)
    return union_all(
        run_concurrently(
            spark, lambda name: _compute_ingest_counts(ingested[name], name), SCHEMAS
        )
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the source tables with their file schemas, which may differ from the declared ones."""
    paths = resolve_table_paths(spark, data_dir)
    tables = run_concurrently(
        spark, lambda name: spark.read.parquet(paths[name]), paths
    )
    return dict(zip(paths, tables))


def _compute_ingest_counts(df: DataFrame, name: str) -> DataFrame:
    """Return one row of counts for a table. Tables with a unique id skip the duplicate check."""
    deletion_counts = [
        F.count_if("is_deleted").alias("deleted_rows"),
        F.count_if(F.isnull("is_deleted")).alias("unflagged_rows"),
    ]
    distinct_count = (
        F.count("*") if "id" in df.columns else F.count_distinct(F.struct(*df.columns))
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        *(deletion_counts if "is_deleted" in df.columns else []),
        (F.count("*") - distinct_count).alias("repeated_rows"),
    )
