"""Versioned storage for named results that are committed atomically as editions of one folder.

    <folder>/edition-<number>-<token>/<result>/   immutable data files
    <folder>/edition-<number>.json                commit marker listing the files of each result

A draft writes only its changes and becomes the current edition when its commit marker is created
by a single rename. Readers get snapshot isolation: later commits do not affect an open edition.
"""

import json
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatgrade.operators.joins import union_all
from heatgrade.sources.filesystem import Location
from heatgrade.sources.sinks import (
    PLANT_PARTITION_COLUMN,
    FileFormat,
    load,
    path_key,
    store,
)

_COMMIT_MARKER_PATTERN = re.compile(r"edition-(\d+)\.json")
_DATA_FOLDER_PATTERN = re.compile(r"edition-(\d+)-\w+")


class _ResultPart(NamedTuple):
    """The part of a result written by one draft. If partitioned by plant, only `plants` are read.

    A result without a `schema` is a folder containing multiple tables.
    """

    result: str
    files: str
    file_format: FileFormat
    schema: dict | None
    plants: list[str] | None


class Edition:
    """A snapshot of a folder's results at the given edition `number`, by default the latest.

    Editions are numbered from 1. Before the first commit, the number is 0 and there are no results.
    """

    def __init__(self, spark: SparkSession, folder: str, number: int | None = None):
        self._spark, self._folder = spark, folder
        self.number = (
            max(self._listed(_COMMIT_MARKER_PATTERN).values(), default=0)
            if number is None
            else number
        )
        parts = json.loads(self._marker().read_text()) if self.number else []
        self._parts = [_ResultPart(**part) for part in parts]

    @property
    def results(self) -> list[str]:
        """The sorted result names."""
        return sorted({part.result for part in self._parts})

    def read(
        self, result_name: str, plants: Collection[str] | None = None
    ) -> DataFrame:
        """Read a result, optionally filtered to `plants` if it is partitioned by plant."""
        parts = [
            part for part in self._parts if part.result == result_name and part.schema
        ]
        if not parts:
            raise KeyError(f"{self._folder} has no result {result_name!r}")
        if plants is not None:
            parts = [
                _filter_part_plants(part, set(plants).intersection) for part in parts
            ]
        matching_parts = [part for part in parts if part.plants != []]
        return union_all(map(self._load, matching_parts or parts[-1:]))

    def folder(self, result_name: str) -> str:
        """Return the path of a result created with `Draft.new_folder`."""
        for part in self._parts:
            if part.result == result_name and not part.schema:
                return self._path(part)
        raise KeyError(f"{self._folder} has no folder {result_name!r}")

    def superseded(self) -> list[str]:
        """List the folders unused by this edition and the previous one. Nothing is deleted."""
        previous_edition = Edition(self._spark, self._folder, max(self.number - 1, 0))
        referenced_folders = {
            part.files for part in self._parts + previous_edition._parts
        }
        data_folders = (
            name
            for name, number in self._listed(_DATA_FOLDER_PATTERN).items()
            if number <= self.number
        )
        return [
            f"{self._folder}/{name}"
            for name in data_folders
            if name not in referenced_folders
        ]

    def _path(self, part: _ResultPart) -> str:
        return f"{self._folder}/{part.files}/{part.result}"

    def _load(self, part: _ResultPart) -> DataFrame:
        schema = StructType.fromJson(part.schema)
        df = load(self._spark, self._path(part), schema, part.file_format)
        if part.plants is None:
            return df
        return df.filter(
            F.col(PLANT_PARTITION_COLUMN).isin(*map(path_key, part.plants))
        ).drop(PLANT_PARTITION_COLUMN)

    def _marker(self) -> Location:
        return Location(self._spark, f"{self._folder}/edition-{self.number:06d}.json")

    def _listed(self, pattern: re.Pattern) -> dict[str, int]:
        matches = map(pattern.fullmatch, Location(self._spark, self._folder).children())
        return {match[0]: int(match[1]) for match in matches if match}


class Draft(Edition):
    """The next, uncommitted edition. Multiple threads may write different results concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.number += 1
        self._files = f"edition-{self.number:06d}-{uuid.uuid4().hex}"
        self._published = self._parts
        self._lock = threading.Lock()

    def add(
        self,
        result_name: str,
        df: DataFrame,
        *,
        file_format: FileFormat = "parquet",
        partition_by: Sequence[str] = (),
        plants: Collection[str] | None = None,
    ) -> DataFrame:
        """Append `df` to a result and return the appended rows, read back from storage.

        If `plants` is given, `df` must come from `with_plant_partition` and contain no other plants.
        """
        partition_columns = (
            partition_by if plants is None else [PLANT_PARTITION_COLUMN, *partition_by]
        )
        path = f"{self._folder}/{self._files}"
        stored_df = store(
            df,
            path,
            result_name,
            file_format=file_format,
            partition_by=partition_columns,
        )
        plants = None if plants is None else sorted(plants)
        part = _ResultPart(
            result_name, self._files, file_format, stored_df.schema.jsonValue(), plants
        )
        with self._lock:
            self._parts = [*self._parts, part]
        return stored_df if plants is None else stored_df.drop(PLANT_PARTITION_COLUMN)

    def replace(self, result_name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result with `df` and return it, read back from storage."""
        self.withdraw(result_name)
        return self.add(result_name, df)

    def new_folder(self, result_name: str) -> str:
        """Replace a result with a new folder for any number of tables, and return its path."""
        self.withdraw(result_name)
        with self._lock:
            self._parts = [
                *self._parts,
                _ResultPart(result_name, self._files, "parquet", None, None),
            ]
        return self.folder(result_name)

    def withdraw(
        self, *result_names: str, plants: Collection[str] | None = None
    ) -> None:
        """Remove the given results from the edition, or only their partitions for `plants`."""
        with self._lock:
            retained_parts = [
                part for part in self._parts if part.result not in result_names
            ]
            if plants is not None:
                target_parts = (
                    part for part in self._parts if part.result in result_names
                )
                pruned_parts = (
                    _filter_part_plants(
                        part, lambda part_plants: set(part_plants) - set(plants)
                    )
                    for part in target_parts
                )
                retained_parts += [part for part in pruned_parts if part.plants != []]
            self._parts = retained_parts

    def _publish(self) -> None:
        if self._parts != self._published:
            marker = Location(self._spark, f"{self._folder}/{self._files}/marker.json")
            marker.write_text(json.dumps([part._asdict() for part in self._parts]))
            marker.rename_to(self._marker())

    def _discard(self) -> None:
        Location(self._spark, f"{self._folder}/{self._files}").delete()


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[Draft]:
    """Publish all of a block's changes as one edition on exit, or discard them if it raises.

    No edition is created if nothing changed. If a concurrent writer published first, the commit
    fails with `OSError` and the block can be retried.
    """
    draft = Draft(spark, folder)
    try:
        yield draft
    except Exception:
        draft._discard()
        raise
    draft._publish()


def _filter_part_plants(
    part: _ResultPart, select_plants: Callable[[list[str]], set[str]]
) -> _ResultPart:
    return (
        part
        if part.plants is None
        else part._replace(plants=sorted(select_plants(part.plants)))
    )
