"""Tests for incrementally refreshing the database replica from snapshots."""

import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from heatgrade import Edition
from heatgrade.operators import changes
from heatgrade.plans.upkeep import refresh
from heatgrade.plans.upkeep.refresh import (
    database_refresh,
    refresh_replica,
    initialise_replica,
)
from heatgrade.sources.relational import RELATIONS, read_export, read_snapshot
from heatgrade.sources.validation import SourceError
from tests.support.compare import assert_same_rows, collect_by_key, collect_tuples
from tests.support.tables import create_df

SCHEMAS = {"plant": "id long, name string", "link": "a long, b long", "idle": "id long"}
OLD_SNAPSHOT = {
    "plant": [(1, "same"), (2, None), (3, "north"), (4, None), (5, "gone")],
    "link": [(1, 1), (1, 1), (1, 1), (None, None), (2, None)],
    "idle": [],
}
NEW_SNAPSHOT = {
    "plant": [(1, "same"), (2, None), (3, "North"), (4, ""), (6, "gone")],
    "link": [(1, 1), (None, None), (None, None), (None, 2)],
    "idle": [],
}


def snapshot(spark, relations):
    return {
        name: create_df(spark, SCHEMAS[name], rows) for name, rows in relations.items()
    }


def assert_copy_matches(spark, replica_dir, relations):
    replica = Edition(spark, replica_dir)
    for name, rows in relations.items():
        assert Counter(collect_tuples(replica.read(name))) == Counter(rows)


def test_refresh_logs_and_applies_changes_idempotently(spark, out):
    initialise_replica(spark, snapshot(spark, OLD_SNAPSHOT), out)
    assert collect_tuples(
        refresh_replica(spark, snapshot(spark, NEW_SNAPSHOT), out)
    ) == [
        ("db_idle", 0, 0, 0, 0),
        ("db_link", 2, 0, 3, 2),
        ("db_plant", 1, 2, 1, 2),
    ]
    assert_copy_matches(spark, out, NEW_SNAPSHOT)
    change_log_df = (
        Edition(spark, out)
        .read("changes/plant")
        .selectExpr(
            "change", "old.id AS old_id", "old.name AS old_name", "new.*", "edition"
        )
    )
    assert collect_tuples(change_log_df) == [
        ("DELETED", 5, "gone", None, None, 2),
        ("INSERTED", None, None, 6, "gone", 2),
        ("UPDATED", 3, "north", 3, "North", 2),
        ("UPDATED", 4, None, 4, "", 2),
    ]
    assert len(list(Path(out).glob("*/idle"))) == 1

    files_before = set(Path(out).rglob("*"))
    rerun_df = refresh_replica(spark, snapshot(spark, NEW_SNAPSHOT), out)
    assert [row[1:] for row in collect_tuples(rerun_df)] == [
        (0, 0, 0, 0),
        (0, 0, 0, 4),
        (0, 0, 0, 5),
    ]
    assert set(Path(out).rglob("*")) == files_before


def test_storage_failure_or_invalid_snapshot_leaves_replica_unchanged(spark, out):
    def fail_on_link_table(df, changes_df):
        if "id" not in df.columns:
            raise OSError("made-up failure of the storage")
        return changes.apply_changes(df, changes_df)

    initialise_replica(spark, snapshot(spark, OLD_SNAPSHOT), out)
    new_dfs = snapshot(spark, NEW_SNAPSHOT)
    with mock.patch.object(refresh, "apply_changes", fail_on_link_table), pytest.raises(
        OSError
    ):
        refresh_replica(spark, new_dfs, out)
    with pytest.raises(SourceError, match="plant.id"):
        refresh_replica(
            spark, new_dfs | {"plant": new_dfs["plant"].union(new_dfs["plant"])}, out
        )
    with pytest.raises(SourceError, match=r"link differs .* \['b'\]"):
        refresh_replica(spark, new_dfs | {"link": new_dfs["link"].drop("b")}, out)
    assert Edition(spark, out).results == sorted(OLD_SNAPSHOT)
    assert_copy_matches(spark, out, OLD_SNAPSHOT)


def test_diff_without_primary_key_matches_duplicate_rows_one_to_one(spark, monkeypatch):
    monkeypatch.setattr(changes, "_COPIES_PER_LOT", 7)
    rng, values = random.Random(4), [None, 1, 2]
    old_rows, new_rows = (
        [(rng.choice(values), rng.choice(values)) for _ in range(60)]
        + [(hot_key, hot_key)] * 49
        for hot_key in (1, 3)
    )
    old_df, new_df = (
        create_df(spark, SCHEMAS["link"], rows) for rows in (old_rows, new_rows)
    )
    changes_df = changes.diff_rows(old_df, new_df.select("b", "a"))
    assert Counter(
        change_type for (change_type,) in collect_tuples(changes_df, "change")
    ) == {
        "INSERTED": (Counter(new_rows) - Counter(old_rows)).total(),
        "DELETED": (Counter(old_rows) - Counter(new_rows)).total(),
    }
    assert_same_rows(changes.apply_changes(old_df, changes_df), new_df)


def test_initial_refresh_inserts_all_rows_and_replica_matches_export(
    spark, sample_dir, out
):
    counts = database_refresh(spark, sample_dir, output_dir=out)
    counts = collect_by_key(counts, "relation", "inserted", "unchanged")
    export_dfs = read_export(spark, sample_dir)
    replica_dfs = read_snapshot(spark, out, 1)
    for name in RELATIONS:
        rows = export_dfs[name].toArrow()
        assert counts[f"db_{name}"] == (len(rows), 0)
        assert Counter(collect_tuples(replica_dfs[name])) == Counter(
            collect_tuples(rows)
        )
