"""Helpers for comparing job output with expected rows, ignoring row order."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from heatgrade.sources.schemas import SCHEMAS
from heatgrade.sources.tables import table_path


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        exports = (file.stem for file in Path(data_dir).glob("dump_*"))
        for name in (*SCHEMAS, *exports):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as `explain` prints it (the final AQE plan once `df` is collected)."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def collect_by_key(df: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    """Collect a dict from a unique key column to one column's value, or a tuple of several."""
    rows = collect_tuples(df, key, *columns)
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(mapping) == len(rows), f"{key} is not unique"
    return mapping


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    for actual_row, expected_row in zip(
        collect_tuples(actual), collect_tuples(expected)
    ):
        differences = {
            name: (left, right)
            for name, left, right in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(left, right)
        }
        assert not differences, f"{differences} in row {actual_row}"
    assert actual.num_rows == expected.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"{_type_name(data_type.value_type)}[]"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change the row order."""
    non_float_keys = [
        _null_safe_sort_key(value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _null_safe_sort_key(value: Any) -> tuple:
    if isinstance(value, (list, dict)):
        return False, "nested", repr(value)
    return value is None, type(value).__name__, 0 if value is None else value


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
