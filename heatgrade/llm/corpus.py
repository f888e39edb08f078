"""Shared operator utilities for reading a corpus and joining results back to its rows.

A corpus is any table with an integer `doc_id` and a string `text`. Ids should be unique, but this
is not required: a document is keyed by both its id and its text, so duplicate rows are treated as
the same document. Where order matters, null ids sort first.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.joins import attach
from heatgrade.parameters import ParameterError
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import table_path

DOC_KEY = ["doc_id", "text_hash"]

# Maximum row count for broadcasting a table with narrow, bounded-width rows.
BROADCAST_LIMIT_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def require(condition: bool, message: str) -> None:
    """Raise `ParameterError` with `message` if `condition` is false."""
    if not condition:
        raise ParameterError(message)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def doc_key_columns() -> list[Column]:
    """Return the expressions for a document's `DOC_KEY` columns."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit."""
    return F.broadcast(df) if df.count() <= BROADCAST_LIMIT_ROWS else df


def annotate_documents(
    docs: DataFrame,
    results: DataFrame,
    columns: Mapping[str, Column],
    keep: Column | None = None,
) -> DataFrame:
    """Add `columns` to every row of `docs`, replacing existing columns of the same name.

    `results` must have at most one row per `DOC_KEY`. The expressions and the row filter `keep`
    can reference its columns, which are null for unmatched documents. The document's own columns
    are nested in the struct `doc` to avoid name collisions.
    """
    joined = attach(_wrap_with_doc_key(docs), results, DOC_KEY)
    if keep is not None:
        joined = joined.filter(keep)
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    nested = joined.select("doc", computed.alias("added"))
    doc_columns = {
        name.lower(): nested["doc"][name].alias(name) for name in docs.columns
    }
    added_columns = {
        name.lower(): nested["added"][name].alias(name) for name in columns
    }
    return nested.select(*(doc_columns | added_columns).values())


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOC_KEY` is not in `excluded`."""
    return attach(
        _wrap_with_doc_key(docs), excluded.select(*DOC_KEY), DOC_KEY, "left_anti"
    ).select("doc.*")


def select_distinct_documents(
    docs: DataFrame, flags: DataFrame, flag_col: str
) -> DataFrame:
    """Return one row of `docs` for each document whose `flag_col` is true.

    `flags` has the `DOC_KEY` and `flag_col` for every row of `docs`. Only documents with duplicate
    rows are deduplicated, so all other texts pass through one join and no aggregation.
    """
    counts = flags.groupBy(*DOC_KEY, flag_col).agg(F.count("*").alias("copies"))
    excluded = materialize(
        counts.filter(~F.col(flag_col) | (F.col("copies") > 1)).drop("copies")
    )
    duplicate_keys = broadcast_if_small(excluded.filter(flag_col).select(*DOC_KEY))
    duplicates = attach(_wrap_with_doc_key(docs), duplicate_keys, DOC_KEY, "left_semi")
    return exclude_documents(docs, excluded).union(
        duplicates.dropDuplicates(DOC_KEY).select("doc.*")
    )


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic random sample of at most `limit` narrow rows, for model fitting.

    A sort with a limit sends every partition's top `limit` rows to a single task, so rows whose
    hash is far too high to reach the global top are filtered out first.
    """
    unit_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    threshold = (4 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(unit_hash <= threshold).orderBy(unit_hash, *df.columns).limit(limit)
    )


def _wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), *doc_key_columns())
