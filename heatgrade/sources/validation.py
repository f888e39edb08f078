"""Schema and primary key validation for source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatgrade.operators.joins import union_all


class SourceError(ValueError):
    """Raised when a source table violates its declared schema or primary key constraints."""


def conform_to_schema(df: DataFrame, table: str, schema: str) -> DataFrame:
    """Select the declared columns from `df`, raising if any is missing or has the wrong type."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SourceError(f"{table}.{field.name} is missing")
        if actual_types[field.name] != expected_type:
            raise SourceError(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return df.select(*expected_schema.names)


def validate_primary_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise if any `id` is null or duplicated in a table or in its nested arrays of structs.

    Hashes are checked first, so the full ids are shuffled only on a duplicate hash or a null id.
    """
    ids = union_all(
        dataset_df.select(
            F.lit(f"{dataset_name}.id").alias("key"), F.col("id").cast("string")
        )
        for table, df in tables.items()
        for dataset_name, dataset_df in _get_keyed_datasets(table, df).items()
    )
    hashes = ids.select(
        F.when(F.isnotnull("id"), F.xxhash64("key", "id")).alias("hash")
    )
    # Repartition first: map-side aggregation would not help, since almost all values are unique.
    hash_counts = hashes.repartition("hash").groupBy("hash").count()
    if not hash_counts.filter("hash IS NULL OR count > 1").count():
        return
    violations = (
        ids.groupBy("key", "id")
        .count()
        .filter("id IS NULL OR count > 1")
        .groupBy("key")
        .agg(F.sum("count"))
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{key} in {row_count} rows" for key, row_count in sorted(violations)
        )
        raise SourceError(f"null or repeated ids: {details}")


def _get_keyed_datasets(table: str, df: DataFrame) -> dict[str, DataFrame]:
    array_columns = [
        name for name, dtype in df.dtypes if dtype.startswith("array<struct<id:")
    ]
    nested_dfs = {
        f"{table}.{name}": df.select(F.inline(F.array_compact(name)))
        for name in array_columns
    }
    return {table: df, **nested_dfs}
