"""Bucketed tables, which Spark can join and aggregate on the bucket key without a shuffle.

    <table>/placement=bucketed/...   one file per partition and bucket
    <table>/placement=spread/...     rows of hot keys too large for one bucket, in unbucketed files
    <table>/_buckets.json            the `Bucketing` metadata, written last

Spark stores bucketing metadata only in its catalog. A table is therefore registered temporarily
while it is written or opened, so no persistent metastore is needed. To any other reader, or without
the metadata file, the directory is a plain Parquet table with the same rows.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.heavy_keys import null_safe_isin
from heatgrade.session import overridden, get_shuffle_partitions
from heatgrade.sources.filesystem import Location

PLACEMENT = "placement"
BUCKETED, SPREAD = "bucketed", "spread"

_METADATA_FILE = "_buckets.json"

# List partitions eagerly when the table is opened, so the catalog is not queried again.
_EAGER_LISTING_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}


class Bucketing(NamedTuple):
    """Bucket spec: each partition is hashed by `key` into `buckets` buckets.

    `folders` maps partition columns to their types, and `spread_keys` lists the hot keys.
    """

    key: str
    buckets: int
    folders: dict[str, str]
    spread_keys: list[str | None]

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Bucketing | None":
        """Load the bucket spec of the table at `path`, or return None if it is not bucketed."""
        if Location(spark, path).is_file():
            return None
        metadata_file = Location(spark, f"{path}/{_METADATA_FILE}")
        return (
            cls(**json.loads(metadata_file.read_text()))
            if metadata_file.exists()
            else None
        )

    def gather(self, df: DataFrame, *drop_columns: str) -> DataFrame:
        """Repartition `df` so that all rows of an output file are in the same task.

        The partition columns in `drop_columns` are dropped before the shuffle. `id` must be unique.
        """
        is_hot_key = null_safe_isin(self.key, self.spread_keys)
        num_tasks = max(self.buckets, get_shuffle_partitions(df.sparkSession))
        bucket_id = F.pmod(F.hash(self.key), self.buckets)
        file_id = F.when(is_hot_key, F.pmod(F.hash("id"), 4 * num_tasks)).otherwise(
            bucket_id
        )
        with_task_id = df.withColumn(
            "_task", F.pmod(F.hash(file_id, *self.folders), num_tasks)
        )
        return (
            with_task_id.drop(*drop_columns)
            .repartitionById(num_tasks, "_task")
            .drop("_task")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite the table at `path` with `df`. Call `gather` first to avoid small files."""
        spark = df.sparkSession
        is_hot_key = null_safe_isin(self.key, self.spread_keys)
        writer = (
            df.withColumn(PLACEMENT, F.when(is_hot_key, SPREAD).otherwise(BUCKETED))
            .write.bucketBy(self.buckets, self.key)
            .options(path=Location(spark, path).uri(), partitionOverwriteMode="static")
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", "overwrite", [PLACEMENT, *self.folders]
            )
        Location(spark, f"{path}/{_METADATA_FILE}").write_text(
            json.dumps(self._asdict())
        )

    def open(self, spark: SparkSession, path: str, schema: str) -> dict[str, DataFrame]:
        """Return one DataFrame per placement. `SPREAD` is included only if there are hot keys."""
        partition_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.folders.items()
        )
        location = Location(spark, f"{path}/{PLACEMENT}={BUCKETED}").uri()
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with overridden(spark, _EAGER_LISTING_CONF), _temporary_table_name(
            spark
        ) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet PARTITIONED BY ({partition_ddl}) "
                f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
            )
            dfs_by_placement = {BUCKETED: spark.table(table_name)}
        if self.spread_keys:
            reader = spark.read.schema(f"{schema}, {partition_ddl}")
            dfs_by_placement[SPREAD] = reader.parquet(f"{path}/{PLACEMENT}={SPREAD}")
        return dfs_by_placement


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop it on exit without deleting its files."""
    name = f"heatgrade_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
