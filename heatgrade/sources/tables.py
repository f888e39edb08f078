"""Readers for the source tables."""

import copy
from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.heavy_keys import null_safe_isin
from heatgrade.operators.joins import union_all
from heatgrade.period import Period
from heatgrade.sources.buckets import BUCKETED, PLACEMENT, SPREAD, Bucketing
from heatgrade.sources.editions import Edition
from heatgrade.sources.filesystem import Location
from heatgrade.sources.schemas import (
    EVENT_MONTH,
    EVENT_TIME_COLUMNS,
    PARTITION_PLANT,
    INSPECTION_MONTH,
    SCHEMAS,
    SEVERAL_PLANTS,
)
from heatgrade.sources.sinks import path_key

BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024

# Name of the output that contains the tables in each version of an ingested copy.
INGESTED_COPY_NAME = "tables"

# Name of the output that contains the corrected version of each table.
CORRECTED_TABLE_NAMES = {name: f"corrected_{name}" for name in SCHEMAS}

# Partition column that identifies the table within a plant extract.
EXTRACTED_TABLE = "table"

_PARTITION_COLUMNS = (PLACEMENT, PARTITION_PLANT, INSPECTION_MONTH, EVENT_MONTH)


def get_table_filename(name: str) -> str:
    """Return a table's name in storage, which may be a single Parquet file or a directory."""
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{data_dir}/{get_table_filename(name)}"


def extracted_path(extract: str, name: str) -> str:
    """Return the path of a table within a plant extract."""
    return f"{extract}/{EXTRACTED_TABLE}={name}"


def resolve_table_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Resolve each source table's path in a raw delivery, an extract or the latest ingested copy.

    A table that has been corrected in `data_dir` resolves to its latest corrected version.
    """
    edition = Edition(spark, data_dir)
    if INGESTED_COPY_NAME in edition.results:
        paths = {
            name: table_path(edition.folder(INGESTED_COPY_NAME), name)
            for name in SCHEMAS
        }
    else:
        is_extract = Location(spark, extracted_path(data_dir, "plant")).exists()
        path_fn = extracted_path if is_extract else table_path
        paths = {name: path_fn(data_dir, name) for name in SCHEMAS}
    corrected = (
        name for name in SCHEMAS if CORRECTED_TABLE_NAMES[name] in edition.results
    )
    return paths | {
        name: table_path(edition.folder(CORRECTED_TABLE_NAMES[name]), name)
        for name in corrected
    }


class Tables:
    """Reader for the source tables in one directory, using their declared schemas.

    For an ingested copy, all tables come from the same snapshot, even during concurrent loads.

    Soft-deleted rows are included because each job handles them differently. Partition pruning
    methods only reduce I/O: callers must still apply their own filters, and a table that is not
    partitioned by the relevant column is returned in full.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.paths = resolve_table_paths(spark, data_dir)
        self._opened: dict[str, dict[str | None, DataFrame]] = {}
        self._bucketing_at = cache(partial(Bucketing.of, spark))
        self._plant_folders: list[str] | None = None
        self._placement: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self._rows(name).drop(*_PARTITION_COLUMNS)

    def as_filed(self, name: str) -> DataFrame:
        """Return a table including its plant and month partition columns, if any."""
        return self._rows(name).drop(PLACEMENT)

    def bucketing(self, name: str) -> Bucketing | None:
        """Return a table's bucketing spec, or None if it is not bucketed."""
        return self._bucketing_at(self.paths[name])

    def of_plants(self, plant_ids: Collection[str]) -> "Tables":
        """Return a copy that reads only the partitions needed to report on the given plants."""
        pruned = copy.copy(self)
        pruned._plant_folders = [SEVERAL_PLANTS, *map(path_key, plant_ids)]
        return pruned

    @property
    def is_bucketed(self) -> bool:
        """Whether steps and inspections are bucketed by inspection id."""
        return self.bucketing("inspection_step") is not None

    def by_inspection(self, join_fn: Callable[["Tables"], DataFrame]) -> DataFrame:
        """Apply a step-to-inspection join, avoiding a shuffle when the tables are bucketed.

        `join_fn` runs once on the bucketed data and again on the few skewed inspections with too
        many steps for one bucket. Those inspections are broadcast so their steps stay distributed.
        """
        views = []
        for placement in self._open("inspection_step"):
            views.append(copy.copy(self))
            views[-1]._placement = placement
        return union_all(map(join_fn, views))

    def between(
        self,
        name: str,
        first_day: date | None,
        last_day: date | None,
        month: str = EVENT_MONTH,
    ) -> DataFrame:
        """Prune an event table to the months covering a date range, including its end midnight."""
        partition_filter = F.lit(True)
        if first_day is not None:
            partition_filter &= F.col(month) >= first_day.replace(day=1)
        if last_day is not None:
            partition_filter &= F.col(month) <= F.date_add(F.lit(last_day), 1)
        return self._pruned(name, month, partition_filter)

    def around(self, name: str, period: Period, month: str = EVENT_MONTH) -> DataFrame:
        """Prune an event table to the month partitions that any filter on `period` could match."""
        return self.between(name, period.first_day, period.last_day, month)

    def steps_inspected_around(self, period: Period) -> DataFrame:
        """Return at least all steps of the inspections `around` a period, ignoring step times."""
        return self.around("inspection_step", period, INSPECTION_MONTH)

    def outside(
        self, name: str, months: Collection[date], month: str = EVENT_MONTH
    ) -> DataFrame:
        """Read an event table, skipping the partitions for the given months."""
        return self._pruned(name, month, F.isnull(month) | ~F.col(month).isin(*months))

    def until(self, name: str, day: date) -> DataFrame:
        """Read an event table, skipping the partitions for months after `day`."""
        return self._pruned(name, EVENT_MONTH, F.col(EVENT_MONTH) <= day)

    def during(self, name: str, period: Period) -> DataFrame:
        """Return the rows of an event table whose event date falls within the period."""
        return self.around(name, period).filter(
            period.whole_days(EVENT_TIME_COLUMNS[name])
        )

    def is_small(self, name: str) -> bool:
        """Return whether a table's files are small enough to broadcast."""
        return Location(self.spark, self.paths[name]).holds_at_most(
            BROADCAST_LIMIT_BYTES
        )

    def lookup(self, name: str) -> DataFrame:
        """Return a lookup table for the right side of a join, broadcast if it `is_small`."""
        return F.broadcast(self[name]) if self.is_small(name) else self[name]

    def _pruned(self, name: str, month: str, partition_filter: Column) -> DataFrame:
        df = self._rows(name)
        if month in df.columns:
            df = df.filter(partition_filter)
        return df.drop(*_PARTITION_COLUMNS)

    def _rows(self, name: str) -> DataFrame:
        dfs_by_placement = self._open(name)
        if name == "inspection_step" and self._placement:
            df = dfs_by_placement[self._placement]
        else:
            df = union_all(dfs_by_placement.values())
        if name == "inspection" and self._placement:
            is_hot_key = null_safe_isin(
                "id", self.bucketing("inspection_step").spread_keys
            )
            inspections_by_placement = {
                BUCKETED: df.filter(~is_hot_key),
                SPREAD: F.broadcast(df.filter(is_hot_key)),
            }
            df = inspections_by_placement[self._placement]
        if self._plant_folders and PARTITION_PLANT in df.columns:
            df = df.filter(F.col(PARTITION_PLANT).isin(self._plant_folders))
        return df

    def _open(self, name: str) -> dict[str | None, DataFrame]:
        """Open a table and cache its file listing so all outputs of a job see the same rows."""
        if name not in self._opened:
            path = self.paths[name]
            bucketing = self.bucketing(name)
            if bucketing:
                dfs_by_placement = bucketing.open(self.spark, path, SCHEMAS[name])
            else:
                dfs_by_placement = {
                    None: self.spark.read.schema(SCHEMAS[name]).parquet(path)
                }
            self._opened.setdefault(name, dfs_by_placement)
        return self._opened[name]


def read_plant_reference(spark: SparkSession, path: str) -> DataFrame:
    """Read `plant_reference` records from a manually maintained file containing a JSON array."""
    return spark.read.json(
        path, SCHEMAS["plant_reference"], multiLine=True, mode="FAILFAST"
    )
