"""Replicate the inspection database by diffing snapshots, as it has no modification timestamps.

Each version of the replica contains the seventeen relations and, in `changes/<relation>`, a change
log of every row inserted, updated or deleted by a refresh. `database_ingest` can read the replica.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.changes import (
    DELETED,
    INSERTED,
    UPDATED,
    apply_changes,
    diff_rows,
)
from heatgrade.operators.joins import union_all
from heatgrade.parameters import job
from heatgrade.session import run_concurrently
from heatgrade.sources.editions import Draft, drafting
from heatgrade.sources.relational import read_snapshot
from heatgrade.sources.scratch import cleaning_up, materialize
from heatgrade.sources.validation import SourceError, validate_primary_keys

_PRESENT = "present"


@job
def database_refresh(
    spark: SparkSession, data_dir: str, *, connections: int = 8, output_dir: str
) -> DataFrame:
    """Sync the replica in `output_dir` with a database snapshot, and return the change counts.

    `data_dir` is an export, another replica or a JDBC URL. Returns one row per relation with its
    `inserted`, `updated`, `deleted` and `unchanged` counts. The initial load inserts all rows.
    """
    with cleaning_up():
        return refresh_replica(
            spark, read_snapshot(spark, data_dir, connections), output_dir
        )


def initialise_replica(
    spark: SparkSession, snapshot: Mapping[str, DataFrame], folder: str
) -> None:
    """Initialise a replica from a snapshot's relations without writing a change log."""
    _check_ids(snapshot)
    with drafting(spark, folder) as draft:
        draft.withdraw(*draft.results)
        run_concurrently(spark, lambda name: draft.add(name, snapshot[name]), snapshot)


def refresh_replica(
    spark: SparkSession, snapshot: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Refresh a replica with relations from any source, like `database_refresh`.

    All relations and change logs are committed atomically. Unchanged relations are not rewritten,
    and an unchanged snapshot creates no new version. Raises `SourceError`, leaving the
    replica unchanged, if an id is null or duplicated or a relation's schema differs from the replica.
    """
    _check_ids(snapshot)
    with cleaning_up(), drafting(spark, folder) as draft:
        change_dfs = run_concurrently(
            spark, lambda name: _refresh_relation(draft, name, snapshot[name]), snapshot
        )
    inserted, updated, deleted, total = (
        F.count_if(F.col("change") == change_type)
        for change_type in (INSERTED, UPDATED, DELETED, _PRESENT)
    )
    relation_names = spark.range(1).select(
        F.explode(F.lit(list(snapshot))).alias("relation")
    )
    return (
        union_all([relation_names, *change_dfs])
        .groupBy(F.concat(F.lit("db_"), "relation").alias("relation"))
        .agg(
            inserted.alias("inserted"),
            updated.alias("updated"),
            deleted.alias("deleted"),
            (total - inserted - updated).alias("unchanged"),
        )
    )


def _refresh_relation(draft: Draft, name: str, new: DataFrame) -> DataFrame:
    """Refresh one relation. Return each logged row's `change`, plus `_PRESENT` per current row."""
    replica_exists = name in draft.results
    replica = draft.read(name) if replica_exists else new.limit(0)
    if sorted(replica.dtypes) != sorted(new.dtypes):
        mismatched_columns = sorted(
            {column for column, _ in set(replica.dtypes) ^ set(new.dtypes)}
        )
        raise SourceError(
            f"{name} differs from its copy in the columns {mismatched_columns}"
        )

    changes = materialize(diff_rows(replica, new))
    change_dfs = []
    if not (replica_exists and changes.isEmpty()):
        logged_changes = draft.add(
            f"changes/{name}", changes.withColumn("edition", F.lit(draft.number))
        )
        replica = draft.replace(name, apply_changes(replica, logged_changes))
        change_dfs.append(logged_changes.select("change"))
    change_dfs.append(replica.select(F.lit(_PRESENT).alias("change")))
    return union_all(change_dfs).withColumn("relation", F.lit(name))


def _check_ids(snapshot: Mapping[str, DataFrame]) -> None:
    relations_with_id = {
        name: df for name, df in snapshot.items() if "id" in df.columns
    }
    if relations_with_id:
        validate_primary_keys(relations_with_id)
