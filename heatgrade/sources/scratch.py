"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`.

Each gets a new subfolder with a random name. Only those subfolders are ever removed: at the end of
the `cleaning_up` block in which they were made, or else when the process exits.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from heatgrade.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)

_pending_cleanup_paths: list[Location] = []
_scoped_temp_paths: ContextVar[list[Location]] = ContextVar("made_in_block")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary folder path that is accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_scratch_dir(spark)}/heatgrade-{app_id}-{label}-{uuid.uuid4().hex}"
    _scoped_temp_paths.get(_pending_cleanup_paths).append(Location(spark, path))
    return path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage, and the result survives executor loss. Unlike a checkpoint, it
    supports column pruning and gives Spark accurate size statistics for planning later joins.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "step")
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def distil(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate tables it created."""
    folder = new_folder(spark, "step")
    with cleaning_up():
        rows = build_df()
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cleaning_up() -> Iterator[None]:
    """Delete a block's temporary folders on exit. Consume or store results inside the block."""
    temp_paths: list[Location] = []
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        _remove_temp_paths(temp_paths)


@atexit.register
def _clean_up_at_exit() -> None:
    _remove_temp_paths(_pending_cleanup_paths)


def _remove_temp_paths(temp_paths: list[Location]) -> None:
    """Delete the paths. Failures are only logged, so that they do not mask the job's outcome."""
    try:
        for folder in temp_paths:
            folder.delete()
    except (Py4JError, OSError) as error:
        _log.warning("temporary folders were left in the shared folder: %s", error)


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{Path(_get_local_temp_dir().name).as_posix()}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local mode, which is deleted at process exit."""
    return tempfile.TemporaryDirectory(prefix="heatgrade-", ignore_cleanup_errors=True)
