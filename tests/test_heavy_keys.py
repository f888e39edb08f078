"""Tests for skewed lookup joins, where one hot key holds a third of the rows and AQE is disabled."""

import pytest

from heatgrade import Tables
from heatgrade.operators.heavy_keys import find_hot_keys, join_skewed_lookup
from heatgrade.operators.images import image_keys
from heatgrade.operators.readings import with_inspector
from heatgrade.sources import tables
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.stages import recorded_stages

NUM_ROWS = 24_000


@pytest.fixture
def rigid_spark(spark, monkeypatch):
    """Return a session with AQE and auto-broadcast disabled, treating every table as large."""
    monkeypatch.setattr(tables, "BROADCAST_LIMIT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def max_rows_per_task(stages):
    return max(row_count for stage in stages for row_count in stage)


def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    key_expr = "CASE WHEN id < 5001 THEN -1 WHEN id < 10001 THEN -2 WHEN id > 16000 THEN id END AS key"
    assert find_hot_keys(spark.range(NUM_ROWS).selectExpr(key_expr), "key") == [
        None,
        -1,
    ]
    assert (
        find_hot_keys(spark.range(NUM_ROWS), "id")
        == find_hot_keys(spark.range(0), "id")
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_lookup_matches_plain_join(rigid_spark, how):
    skewed_df = rigid_spark.range(NUM_ROWS).selectExpr(
        "id", "array(7, -1, NULL, id)[id % 4] AS key"
    )
    lookup_df = rigid_spark.range(NUM_ROWS // 2).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    assert_same_rows(
        join_skewed_lookup(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_inspector_join_avoids_skew_from_shared_login(rigid_spark, source):
    data_dir = source(inspector=[{"id": n, "full_name": f"{n}"} for n in range(99)])
    source_tables = Tables(rigid_spark, data_dir)
    skewed_df = rigid_spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS inspector_id"
    )
    with recorded_stages(rigid_spark) as baseline_stages:
        skewed_df.join(
            source_tables["inspector"],
            skewed_df["inspector_id"] == source_tables["inspector"]["id"],
        ).toArrow()
    with recorded_stages(rigid_spark) as stages:
        names = collect_by_key(
            with_inspector(skewed_df, source_tables), "id", "full_name"
        )
    assert (
        max_rows_per_task(baseline_stages) > NUM_ROWS / 3
        and max_rows_per_task(stages) < NUM_ROWS / 10
    )
    assert names == {
        n: "7" if n % 3 == 0 else f"{n}" if n < 99 else None for n in range(NUM_ROWS)
    }


def test_image_join_avoids_skew_from_placeholder_image(rigid_spark, source):
    source_tables = Tables(
        rigid_spark, source(inspection_image=[{"id": f"{n}"} for n in range(NUM_ROWS)])
    )
    steps_df = rigid_spark.range(NUM_ROWS).selectExpr(
        "id AS step_id", "array(string(if(id % 3 = 0, 7, id))) AS image_ids"
    )
    with recorded_stages(rigid_spark) as stages:
        keys_by_step = collect_by_key(
            image_keys(steps_df, source_tables), "step_id", "visual_image_ids"
        )
    assert max_rows_per_task(stages) < NUM_ROWS / 6
    assert keys_by_step == {n: [f"{n if n % 3 else 7}.jpg"] for n in range(NUM_ROWS)}
