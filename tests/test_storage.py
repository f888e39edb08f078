"""Tests for file formats, keyed tables and the scratch directory."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from heatgrade import ParameterError
from heatgrade.session import run_concurrently
from heatgrade.sources import scratch
from heatgrade.sources.filesystem import Location
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.sinks import (
    FORMAT_OPTIONS,
    folder_key,
    path_key,
    store,
    write_by_plant,
)
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.tables import create_df

# Synthetic values that exercise escaping in text formats and partition directory names.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "null",
        "\\N",
        "#comment",
        '""',
        '"',
        'a"b,c',
        "\\",
        '\\"',
    ),
    *("\n", "\r", "a\r\nb", "a\n\nb\r", "\ttab"),
    *("\N{BYTE ORDER MARK}x", "a\0b", "\N{LINE SEPARATOR}"),
    *("Юг / «1»", "ЮГ / «1»", "..", "a=b%20", "😀", "я" * 3000, "unknown"),
]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_values_round_trip_in_every_format(spread_spark, out, file_format):
    schema = "id int, text string, at timestamp_ntz, amount decimal(9,3), items array<string>"
    rows = [
        (n, text, "2026-03-08 02:30:00.000001", -999999.999, ["b", text, "a"])
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_df(
        spread_spark, schema, [*rows, (-1, "x", None, 0.001, []), (None,) * 5]
    )
    assert_same_rows(write_by_plant(df, out, "rows", "text", file_format), df)
    partition_dirs = {path.name.lower() for path in Path(out, "rows").glob("plant=*")}
    assert len(partition_dirs) == len(EDGE_CASE_STRINGS) + 1


def test_csv_output_is_readable_by_standard_csv_parser(spark, out):
    df = create_df(
        spark, "text string, items array<string>", [('say "hi",\nbye', ["a", "б"])]
    )
    store(df.coalesce(1), out, "rows", file_format="csv")
    (csv_path,) = Path(out, "rows").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["text"], json.loads(row["items"])) == ('say "hi",\nbye', ["a", "б"])


def test_rejects_unknown_file_format(spark, out):
    with pytest.raises(ParameterError, match="xlsx"):
        store(spark.range(1), out, "rows", file_format="xlsx")


def test_keyed_table_applies_each_batch_exactly_once_across_snapshots(spark, out):
    schema = "key string, value int"
    table, expected = KeyedTable(spark, out, schema, ["key"], snapshot_every=3), {}
    assert table.read().isEmpty()
    batches = [
        ({"a": 1, None: 1, "b": 1}, []),
        ({"a": 2}, ["b"]),
        ({None: 3, "b": 3}, ["a"]),
        ({}, []),
        ({"c": 5}, [None]),
    ]
    for batch_id, (upserts, deletes) in enumerate(batches):
        deletes_df = create_df(spark, "key string", [(key,) for key in deletes])
        table.commit(
            batch_id, create_df(spark, schema, list(upserts.items())), deletes_df
        )
        table.commit(batch_id, create_df(spark, schema, [("replayed", 0)]))
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert collect_by_key(table.read(), "key", "value") == expected
    assert len(list(Path(out).glob("*-snapshot"))) == 2


def test_keyed_table_deletes_only_its_own_superseded_batches(spark, out):
    previous_run_dir = Path(out, f"{0:012d}-changes")
    previous_run_dir.mkdir(parents=True)
    table = KeyedTable(spark, out, "key string, value long", ["key"], snapshot_every=1)
    for batch_id in (1, 2, 3):
        table.add(
            batch_id,
            create_df(spark, "key string, value long", [("a", 1), ("a", None)]),
        )
    assert collect_by_key(table.read(), "key", "value") == {"a": 3}
    assert sorted(int(batch_dir.name[:12]) for batch_dir in Path(out).iterdir()) == [
        0,
        2,
        3,
    ]
    assert table.superseded() == [str(previous_run_dir)]


def test_partition_key_matches_between_spark_and_python(spark):
    texts = [text for text in EDGE_CASE_STRINGS if text is not None]
    keys_df = create_df(spark, "text string", [(t,) for t in texts]).withColumn(
        "key", folder_key("text")
    )
    assert collect_by_key(keys_df, "text", "key") == {
        text: path_key(text) for text in texts
    }


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, out):
    schema = "key string, value int"
    table = KeyedTable(spark, out, schema, ["key"])
    table.commit(0, create_df(spark, schema, [("a", 1)]))
    create_df(spark, schema, [("a", 99), ("b", 99)]).write.parquet(
        f"{out}/{1:012d}-changes"
    )
    assert (table.last_batch(), collect_by_key(table.read(), "key", "value")) == (
        0,
        {"a": 1},
    )
    table.commit(1, create_df(spark, schema, [("a", 2)]))
    assert collect_by_key(table.read(), "key", "value") == {"a": 2}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_only_tables_materialized_inside_context(spark, out):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.cleaning_up():
        (inner_df,) = run_concurrently(spark, scratch.materialize, [spark.range(3)])
        saved_df = store(inner_df, out, "saved")
    assert (outer_df.count(), saved_df.count()) == (3, 3)
    assert not any(Location(spark, file).exists() for file in inner_df.inputFiles())


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
