"""Helpers for testing with small corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.crosscheck import load_statements
from tests.support.compare import get_physical_plan
from tests.support.tables import create_df

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "text_hash",
    "covered",
    "line",
    "tokens",
    "spans",
    "node",
    "piece",
    "a.b",
)

_SYLLABLES = "ka lo mi nu pe ra si to vu wen dor ith an el ost".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def generate_megabyte_text(seed: int) -> str:
    """Generate multiline text larger than 1 MB."""
    return "\n".join(
        generate_text(seed * 1000 + line_no, 150) for line_no in range(1000)
    )


def make_edge_case_rows() -> Rows:
    """Return null, empty, blank and very long texts, plus null ids and duplicate rows and ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t\n\n"),
        (904, "\n".join(generate_text(seed, 300) for seed in range(9000, 9080))),
        (None, generate_text(905, 30)),
        (None, None),
        (906, generate_text(906, 30)),
        (906, generate_text(906, 30)),
        (907, generate_text(907, 30)),
        (907, generate_text(908, 30) + " żółć 😀"),
    ]


def create_corpus_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes all `CONFLICTING_COLUMNS`."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_preserves_input_columns(result: pa.Table) -> None:
    """Assert that the `CONFLICTING_COLUMNS` added by `create_corpus_df` are unchanged."""
    assert {name: set(result[name].to_pylist()) for name in CONFLICTING_COLUMNS} == {
        n: {n} for n in CONFLICTING_COLUMNS
    }


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against a corpus directory."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_statements()[name]).to_arrow_table()
