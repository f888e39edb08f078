"""Corrected source tables, which `Tables` reads instead of the originals.

Each correction is published as one edition of its output folder, so its tables are updated
atomically and its input files are never modified. The output folder may be the ingested copy
itself. In that case corrections are cumulative, visible to every job, and reset by the next load.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from heatgrade.parameters import ParameterError
from heatgrade.sources.editions import Draft, drafting
from heatgrade.sources.filesystem import Location
from heatgrade.sources.filing import write_partitioned_table
from heatgrade.sources.tables import INGESTED_COPY_NAME, CORRECTED_TABLE_NAMES, Tables


class Correction(NamedTuple):
    """The source `tables` to correct and the `draft` that the results are written to."""

    tables: Tables
    draft: Draft

    def rewrite(
        self, table_name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Transform a source table, write it with its existing layout, and read it back.

        `transform` may drop or update rows, but must not move them to another plant or month. It
        must pass unknown columns through, because they determine each row's partition.
        """
        folder = self.draft.new_folder(CORRECTED_TABLE_NAMES[table_name])
        write_partitioned_table(
            transform(self.tables.as_filed(table_name)),
            folder,
            table_name,
            self.tables.bucketing(table_name),
        )
        return Tables(self.tables.spark, folder)[table_name]


@contextmanager
def correcting(
    spark: SparkSession, data_dir: str, output_dir: str
) -> Iterator[Correction]:
    """Publish all of a block's results atomically on exit, or discard them if it raises.

    The draft is opened before the tables are read, so a concurrent load makes the correction fail
    instead of being shadowed by stale rows.
    """
    with drafting(spark, output_dir) as draft:
        if INGESTED_COPY_NAME not in draft.results:
            check_output_is_not_source(spark, data_dir, output_dir)
        yield Correction(Tables(spark, data_dir), draft)


def check_output_is_not_source(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Reject writing to the source folder, where a copy would shadow all later deliveries."""
    if (
        output_dir
        and Location(spark, output_dir).uri() == Location(spark, data_dir).uri()
    ):
        raise ParameterError(
            "output_dir must not be the folder of the delivered tables"
        )
