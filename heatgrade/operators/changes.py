"""Compute and apply row-level changes between two snapshots of a table.

Rows are matched on `id`, which must be non-null and unique. Tables without that column are
compared as multisets of whole rows, so duplicates count and the only changes are inserts and
deletes. Comparisons are null-safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrade.operators.joins import attach
from heatgrade.session import get_shuffle_partitions

INSERTED = "INSERTED"
UPDATED = "UPDATED"
DELETED = "DELETED"

# Duplicate rows are generated in batches of at most this size to spread the work across tasks.
_COPIES_PER_LOT = 10_000


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per change, with its `change` type and `old` and `new` values as structs."""
    row_struct = F.struct(*old.columns)
    if "id" in old.columns:
        before = old.select("id", row_struct.alias("old"))
        after = new.select("id", row_struct.alias("new"))
        diff_df = before.join(after, "id", "full").filter("NOT old <=> new")
    else:
        signed_counts = new.select(
            row_struct.alias("row"), F.lit(1).alias("copies")
        ).union(old.select(row_struct, F.lit(-1)))
        diff_df = _explode_net_counts(signed_counts).selectExpr(
            "if(copies < 0, row, NULL) AS old", "if(copies > 0, row, NULL) AS new"
        )
    change_type = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), DELETED)
        .otherwise(UPDATED)
    )
    return diff_df.select(change_type.alias("change"), "old", "new")


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes produced by `diff_rows` to `df`."""
    added_df = changes.filter("new IS NOT NULL").select("new.*")
    removed_df = changes.filter("old IS NOT NULL").selectExpr(
        "old AS row", "-1 AS copies"
    )
    if "id" in df.columns:
        retained_df = df.join(removed_df.select("row.id"), "id", "left_anti")
    else:
        row_counts = df.select(F.struct("*").alias("row"), F.lit(1).alias("copies"))
        removed_keys = removed_df.select("row").distinct()
        remaining_df = _explode_net_counts(
            attach(row_counts, removed_keys, ["row"], "left_semi").union(removed_df)
        )
        retained_df = (
            attach(row_counts, removed_keys, ["row"], "left_anti")
            .union(remaining_df)
            .select("row.*")
        )
    return added_df.unionByName(retained_df)


def _explode_net_counts(signed: DataFrame) -> DataFrame:
    """Sum the signed `copies` of each `row` and repeat the row `abs(copies)` times."""
    num_copies = F.abs("copies")
    return (
        signed.groupBy("row")
        .agg(F.sum("copies").alias("copies"))
        .filter(num_copies > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_LOT)))
        )
        .repartition(get_shuffle_partitions(signed.sparkSession), "row", "first")
        .withColumn("last", F.least(F.col("first") + _COPIES_PER_LOT - 1, num_copies))
        .select("row", "copies", F.explode(F.sequence("first", "last")))
        .select("row", "copies")
    )
