"""Write results as Parquet, JSON or CSV folders that round-trip without loss.

Each result is written to a subfolder named after it, and a rerun overwrites only that subfolder.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from heatgrade.parameters import check_type

FileFormat = Literal["parquet", "json", "csv"]

# By default, Spark truncates timestamps to milliseconds in text formats.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# CSV follows RFC 4180: quotes are doubled, null is an empty field and an empty string is "".
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

PLANT_PARTITION_COLUMN = "plant"

# Single-letter transliteration from Russian to Latin, used only to keep folder names readable.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюяАБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"
_LATIN = "abvgdeezzijklmnoprstufhccssyyyeuaABVGDEEZZIJKLMNOPRSTUFHCCSSYYYEUA"
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9]+"
_LABEL_LENGTH, _DIGEST_LENGTH = 40, 16


def folder_key(name: str | Column) -> Column:
    """Build a path-safe partition value: a readable slug plus a hash of the full string.

    Raw names are unsafe: they can contain slashes, differ only in case or exceed file name length
    limits, and Spark writes empty strings and nulls to the same partition.
    """
    transliterated = F.translate(name, _CYRILLIC, _LATIN)
    slug = F.substring(
        F.regexp_replace(transliterated, _UNSAFE_CHARS_PATTERN, "-"), 1, _LABEL_LENGTH
    )
    digest = F.substring(F.sha2(name, 256), 1, _DIGEST_LENGTH)
    return F.coalesce(F.concat(slug, F.lit("_"), digest), F.lit("unknown"))


def path_key(name: str) -> str:
    """Compute the `folder_key` of a Python string on the driver."""
    transliterated = name.translate(str.maketrans(_CYRILLIC, _LATIN))
    slug = re.sub(_UNSAFE_CHARS_PATTERN, "-", transliterated)[:_LABEL_LENGTH]
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def store(
    rows: DataFrame,
    output_dir: str,
    name: str,
    *,
    file_format: FileFormat = "parquet",
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write `rows` to `output_dir/name` and return the table, read back from storage."""
    check_type("file_format", file_format, FileFormat)
    path = f"{output_dir}/{name}"
    json_fields = _get_json_encoded_fields(rows.schema, file_format)
    serialized_columns = {
        field.name: F.to_json(field.name, _TIMESTAMP_OPTIONS) for field in json_fields
    }
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = rows.withColumns(serialized_columns).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.save(
        path,
        file_format,
        "overwrite",
        list(partition_by),
        **FORMAT_OPTIONS[file_format],
    )
    return load(rows.sparkSession, path, rows.schema, file_format)


def with_plant_partition(
    rows: DataFrame, plant_column: str, *group_columns: str
) -> DataFrame:
    """Add `PLANT_PARTITION_COLUMN` from `plant_column` and sort within partitions for writing.

    There is no shuffle, so a large plant is written by many tasks. To avoid small files, pass rows
    that were already numbered or rebalanced by plant. Numbered rows keep their `row_no` order in
    each file, per group if `group_columns` distinguish multiple lists within a plant.
    """
    sort_columns = (
        [PLANT_PARTITION_COLUMN, *group_columns, "row_no"]
        if "row_no" in rows.columns
        else [PLANT_PARTITION_COLUMN]
    )
    return rows.withColumn(
        PLANT_PARTITION_COLUMN, folder_key(plant_column)
    ).sortWithinPartitions(*sort_columns)


def write_by_plant(
    rows: DataFrame,
    output_dir: str,
    name: str,
    plant_column: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Write like `store`, with one partition for each value of `plant_column`."""
    keyed_df = with_plant_partition(rows, plant_column)
    stored_df = store(
        keyed_df,
        output_dir,
        name,
        file_format=file_format,
        partition_by=[PLANT_PARTITION_COLUMN],
    )
    return stored_df.drop(PLANT_PARTITION_COLUMN)


def load(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read a table written by `store`."""
    json_fields = _get_json_encoded_fields(schema, file_format)
    storage_schema = StructType(
        [StructField(f.name, StringType()) if f in json_fields else f for f in schema]
    )
    options = dict(FORMAT_OPTIONS[file_format])
    if file_format == "csv":
        # Spark also reads "" as null, unless `nullValue` is a string that never occurs in the data.
        options["nullValue"] = uuid.uuid4().hex
    rows = spark.read.load(path, file_format, storage_schema, **options)
    parsed_columns = {
        f.name: F.from_json(f.name, f.dataType, _TIMESTAMP_OPTIONS) for f in json_fields
    }
    return rows.withColumns(parsed_columns).select(
        *(f"`{name}`" for name in schema.names)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with `schema`, for a table that has not been written yet."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)


def _get_json_encoded_fields(
    schema: StructType, file_format: FileFormat
) -> list[StructField]:
    """Return the complex-typed fields that the format can only store as JSON strings."""
    if file_format != "csv":
        return []
    return [
        f for f in schema if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
