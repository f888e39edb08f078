"""Helpers for building small source tables and DataFrames from inline rows."""

from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatgrade.sources.schemas import SCHEMAS
from heatgrade.sources.tables import table_path

NOON = "2026-03-17 12:00"

# One synthetic default row per table. Together they produce a single critical finding.
DEFAULT_ROWS = {
    "plant": {
        "id": "p1",
        "name": "North",
        "is_deleted": False,
        "facilities": [{"id": "f1", "name": "Hall", "is_deleted": False}],
    },
    "plant_reference": {"plant_name": "Default"},
    "defect_type": {"id": "t1", "name": "Bolted", "t_max": 90, "t_excess": 40},
    "inspector": {
        "id": 1,
        "full_name": "Lead",
        "is_deleted": False,
        "plant_ids": ["p1"],
    },
    "equipment": {
        "id": "e1",
        "name": "Pump",
        "plant_id": "p1",
        "plant_name": "North",
        "facility_id": "f1",
        "facility_name": "Hall",
        "equipment_path": "Bay > Pump",
        "equipment_depth": 2,
        "is_container": False,
        "is_deleted": False,
    },
    "inspection": {
        "id": "i1",
        "equipment_id": "e1",
        "inspector_id": 1,
        "started_at": NOON,
        "status": "COMPLETED",
        "is_deleted": False,
        "synced_at": NOON,
    },
    "inspection_step": {
        "id": "s1",
        "inspection_id": "i1",
        "defect_id": "d1",
        "defect_type_id": "t1",
        "unit_name": "A",
        "started_at": NOON,
        "t_environment": 20,
        "t_observed": 100,
        "is_deleted": False,
        "synced_at": NOON,
    },
    "equipment_defect": {
        "id": "d1",
        "equipment_id": "e1",
        "unit_name": "A",
        "status": "DETECTED",
        "detected_at": NOON,
        "is_deleted": False,
    },
    "inspection_image": {
        "id": "m1",
        "image_type": "VISUAL",
        "original_file_name": "IMG_1",
        "is_deleted": False,
    },
    "sticker_installation": {
        "control_point_id": "c1",
        "inspector_id": 1,
        "installed_at": NOON,
        "kind": "INSTALLATION",
        "count": 1,
        "synced_at": NOON,
    },
    "work_log": {
        "id": "w1",
        "inspector_id": 1,
        "plant_id": "p1",
        "started_at": "2026-03-17 08:00",
        "completed_at": "2026-03-17 16:00",
    },
    "work_log_inspector": {"work_log_id": "w1", "inspector_id": 2},
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables and return their directory.

    Each given row overrides fields of the table's default row. Omitted tables contain only their
    default row.
    """
    for name in SCHEMAS:
        write_rows(Path(table_path(str(folder), name)), name, tables.get(name, [{}]))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file of a source table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _build_arrow_table(
            [DEFAULT_ROWS[table_name] | row for row in rows], SCHEMAS[table_name]
        ),
        path,
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Timestamps may be ISO strings and decimals any number."""
    column_names = _ddl_to_arrow_schema(schema).names
    table = _build_arrow_table([dict(zip(column_names, row)) for row in rows], schema)
    return spark.createDataFrame(table, schema)


def _build_arrow_table(rows: list[dict], ddl: str) -> pa.Table:
    schema = _ddl_to_arrow_schema(ddl)
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.type) for f in schema} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


@cache
def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return value
