"""A stored table that applies numbered batches of upserts and deletes atomically and idempotently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatgrade.operators.joins import attach
from heatgrade.sources.filesystem import Location
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import create_empty_df

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_COMMIT_MARKER = "_COMMITTED"

_written_by_this_process: set[str] = set()


class KeyedTable:
    """A table with one row per key, stored as a Parquet snapshot plus a changelog.

    Each batch writes only its changed rows to its own folder, and is committed once its marker
    file exists. Readers therefore never see a partial batch, and replayed batches are skipped.
    Every `snapshot_every` batches the table is compacted into a full snapshot, which bounds the
    cost of a read.

    Folders older than the last two snapshots are `superseded`. A new snapshot deletes those that
    this process wrote; folders from earlier runs are left for their owner to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def last_batch(self) -> int | None:
        """Return the number of the last committed batch, or None if there is none."""
        folders = self._current_folders()
        return int(folders[-1].split("-")[0]) if folders else None

    def next_batch(self) -> int:
        """Return the lowest batch number that the table still accepts."""
        last_batch_no = self.last_batch()
        return 0 if last_batch_no is None else last_batch_no + 1

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        folders = self._current_folders()
        if not folders:
            return create_empty_df(self._spark, self._schema)
        snapshot_folder, *change_folders = folders
        snapshot_df = self._load([snapshot_folder], self._schema)
        if not change_folders:
            return snapshot_df
        changelog_schema = (
            StructType(list(self._schema))
            .add("_removed", "boolean")
            .add("_batch", "long")
        )
        newest_first = Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
        ranked_changes = self._load(change_folders, changelog_schema).withColumn(
            "_age", F.row_number().over(newest_first)
        )
        return self._apply(ranked_changes.filter("_age = 1"), snapshot_df)

    def read_matching(
        self, df: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match `df` on `join_keys`, by default the table's key."""
        join_keys = list(join_keys or self._keys)
        return attach(
            self.read(), df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def add(self, batch_no: int, increments: DataFrame) -> None:
        """Add `increments`, which has the table's columns, to the stored totals for each key."""
        increments = materialize(self._summed(increments))
        self.commit(
            batch_no,
            self._summed(increments.unionByName(self.read_matching(increments))),
        )

    def commit(
        self, batch_no: int, upserts: DataFrame, removals: DataFrame | None = None
    ) -> None:
        """Apply `upserts` and delete the keys in `removals`, unless the batch is already committed.

        Keys must be unique across both inputs.
        """
        if batch_no < self.next_batch():
            return
        changes = self._conform(upserts).withColumn("_removed", F.lit(False))
        if removals is not None:
            tombstones = removals.select(*self._keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if 0 < len(self._current_folders()) < self._snapshot_every:
            batch_type = _CHANGES
            output_df = changes.withColumn("_batch", F.lit(batch_no).cast("long"))
        else:
            batch_type = _SNAPSHOT
            output_df = self._apply(changes, self.read())
        folder = f"{self._path}/{batch_no:012d}-{batch_type}"
        output_df.write.parquet(folder, mode="overwrite")
        Location(self._spark, f"{folder}/{_COMMIT_MARKER}").touch()
        _written_by_this_process.add(folder)
        if batch_type == _SNAPSHOT:
            for stale_folder in _written_by_this_process.intersection(
                self.superseded()
            ):
                _written_by_this_process.remove(stale_folder)
                Location(self._spark, stale_folder).delete()

    def superseded(self) -> list[str]:
        """List obsolete folders. The previous snapshot is retained, as readers may still use it."""
        folder_names = Location(self._spark, self._path).children()
        snapshots = [
            name
            for name in folder_names
            if name.endswith(_SNAPSHOT) and self._is_finished(name)
        ]
        oldest_retained = min(snapshots[-2:], default="")
        return [
            f"{self._path}/{name}" for name in folder_names if name < oldest_retained
        ]

    def _is_finished(self, folder_name: str) -> bool:
        return Location(
            self._spark, f"{self._path}/{folder_name}/{_COMMIT_MARKER}"
        ).exists()

    def _summed(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self._schema.names if name not in self._keys]
        return df.groupBy(*self._keys).agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in value_columns)
        )

    def _apply(self, changes: DataFrame, base_df: DataFrame) -> DataFrame:
        unchanged_df = attach(
            base_df, changes.select(*self._keys), self._keys, "left_anti"
        )
        return (
            changes.filter("NOT _removed")
            .select(*self._schema.names)
            .unionByName(unchanged_df)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{f}" for f in folders)
        )

    def _current_folders(self) -> list[str]:
        """List the latest committed snapshot and the committed changes after it, oldest first."""
        folders = []
        for name in reversed(Location(self._spark, self._path).children()):
            if self._is_finished(name):
                folders.append(name)
                if name.endswith(_SNAPSHOT):
                    break
        return folders[::-1]
