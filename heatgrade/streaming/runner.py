"""Streaming sources for uploaded files and table sinks for their results.

Each job processes the files that arrived since its last run, then stops. Checkpoints are stored in
`<output_dir>/progress`, so rerunning with the same `output_dir` neither loses nor duplicates data.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from heatgrade.session import overridden
from heatgrade.sources.filesystem import Location
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.schemas import SCHEMAS
from heatgrade.sources.scratch import cleaning_up, materialize
from heatgrade.sources.sinks import create_empty_df, store
from heatgrade.sources.tables import table_path, resolve_table_paths

# Most jobs accept arbitrarily late rows, so their state must be able to grow beyond the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# By default, Spark skips new files whose timestamp is over a week older than the newest file's.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "1000000d"}


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files, oldest first, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(**_FILE_SOURCE_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = resolve_table_paths(spark, inbox_dir)[table]
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob for a single-file table.
        path = table_path(inbox_dir, f"{{{table}}}")
    return reader.parquet(path)


def read_inbox_batch(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Batch-read all files of a table, whether or not `read_inbox_stream` has processed them."""
    reader = spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return reader.parquet(resolve_table_paths(spark, inbox_dir)[table])


class StreamOutput:
    """Manages the directory that holds a streaming job's output tables and checkpoints."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self.folder = output_dir

    def read(
        self, name: str, schema: StructType | str, before_batch: float = math.inf
    ) -> DataFrame:
        """Read the append-only table `name`, which is empty until a batch has written to it."""
        path = f"{self.folder}/{name}"
        batch_paths = [
            f"{path}/{child}"
            for child in Location(self._spark, path).children()
            if int(child.removeprefix("batch=")) < before_batch
        ]
        if not batch_paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*batch_paths)

    def append(self, df: DataFrame, name: str, batch_no: int) -> None:
        """Append a micro-batch to the table `name`. A retry overwrites the batch's partition."""
        store(df, self.folder, f"{name}/batch={batch_no}")

    def update(
        self, aggregated_df: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregation and return the stored table."""
        table = KeyedTable(
            self._spark, f"{self.folder}/{name}", aggregated_df.schema, keys
        )

        @cleaning_up()
        def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
            # Evaluating the batch is what commits the aggregation state, so materialize it
            # exactly once, even if the table already contains this batch.
            table.commit(batch_no, materialize(batch_df))

        self._catch_up(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            name,
        )
        return table.read()

    def merge(
        self,
        stream_df: DataFrame,
        name: str,
        schema: str,
        keys: Sequence[str],
        merge_batch: Callable[[KeyedTable, int, DataFrame], None],
    ) -> DataFrame:
        """Merge each micro-batch into a state table using `merge_batch`, and return the table."""
        path = f"{self.folder}/{name}"

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            merge_batch(
                KeyedTable(batch_df.sparkSession, path, schema, keys),
                batch_no,
                batch_df,
            )

        self.for_each_batch(stream_df, name, process_batch)
        return KeyedTable(self._spark, path, schema, keys).read()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `batch_fn` with each micro-batch and its number. Failed batches are replayed."""
        aqe_enabled = self._spark.conf.get(_AQE_ENABLED_KEY)

        @cleaning_up()
        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            # Stateful streams run in a cloned session with AQE off, which disables skew joins.
            batch_df.sparkSession.conf.set(_AQE_ENABLED_KEY, aqe_enabled)
            try:
                batch_fn(batch_df, batch_no)
            finally:
                batch_df.sparkSession.conf.set(_AQE_ENABLED_KEY, "false")

        self._catch_up(stream_df.writeStream.foreachBatch(process_batch), name)

    def _catch_up(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
        with overridden(self._spark, _ROCKSDB_STATE_STORE_CONF):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
