"""Test skew-aware operators on multi-partition data against plain Python reference results."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatgrade.operators import graphs, ordering
from heatgrade.operators.joins import attach, range_join
from heatgrade.operators.quantiles import exact_medians, exact_quantiles
from heatgrade.session import overridden
from tests.support.compare import collect_by_key, get_physical_plan, collect_tuples
from tests.support.stages import recorded_stages
from tests.support.tables import create_df

SCHEMA = "id int, owner string, value int"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: about half share one owner; the rest have a null or infrequent owner."""
    rng = random.Random(7)
    owners = ["m"] * 30 + [None] * 5 + list("abcdefghijklnopqrstuvwxyz")
    return [(n, rng.choice(owners), rng.choice([None, *range(12)])) for n in range(300)]


def group_by_owner(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


@pytest.mark.parametrize("groups", [["owner"], []])
def test_row_numbers_are_consecutive_across_partitions(
    spread_spark, rows, groups, group_handling
):
    numbered_df = ordering.with_row_number(
        create_df(spread_spark, SCHEMA, rows), groups, ["value", "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, row[2] or 0, row[0]))
    row_groups = group_by_owner(sorted_rows).values() if groups else [sorted_rows]
    expected = {
        row[0]: row_no
        for members in row_groups
        for row_no, row in enumerate(members, 1)
    }
    assert collect_by_key(numbered_df, "id", "row_no") == expected


def test_single_large_group_is_distributed_across_tasks(spread_spark):
    skewed_df = spread_spark.range(40_000).withColumn("owner", F.lit("m"))
    with recorded_stages(spread_spark) as stages:
        row_numbers = collect_by_key(
            ordering.with_row_number(skewed_df, ["owner"], ["id"]), "id", "row_no"
        )
    assert row_numbers == {n: n + 1 for n in range(40_000)}
    assert 0 < max(row_count for stage in stages for row_count in stage) < 15_000

    running_df = ordering.with_running_aggregates(
        skewed_df, ["owner"], ["id"], before=ordering.highest("id")
    )
    assert (
        max(spread_spark.read.parquet(file).count() for file in running_df.inputFiles())
        < 15_000
    )


def test_row_numbering_does_not_recompute_upstream_join(spread_spark):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2026-03-08 02:30' + id % 977 * INTERVAL 1 MICROSECOND AS at"
    )
    left_df = spread_spark.range(20_000).selectExpr("id", timestamp_expr)
    right_df = spread_spark.range(21_000)
    with recorded_stages(spread_spark) as stages:
        numbered_df = ordering.with_row_number(
            left_df.join(right_df, "id"), [], ["at", "id"]
        )
        ordered_ids = [n for _, n in collect_tuples(numbered_df, "row_no", "id")]
    assert ordered_ids == sorted(range(20_000), key=lambda n: n % 977)
    shuffle_counts = [sum(stage) for stage in stages]
    assert (shuffle_counts.count(41_000), shuffle_counts.count(20_000)) == (1, 1)
    assert "from_json" not in get_physical_plan(numbered_df)


def test_running_aggregates_cover_all_preceding_rows_in_group(
    spread_spark, rows, group_handling
):
    running_df = ordering.with_running_aggregates(
        create_df(spread_spark, SCHEMA, rows),
        ["owner"],
        [F.desc("id")],
        top=ordering.highest("value"),
        bottom=ordering.lowest("value"),
        so_far=ordering.total("value"),
    )
    expected = {}
    for row_id, owner, _ in rows:
        preceding = [
            v for n, o, v in rows if o == owner and n > row_id and v is not None
        ]
        expected[row_id] = (
            max(preceding, default=None),
            min(preceding, default=None),
            sum(preceding),
        )
    assert collect_by_key(running_df, "id", "top", "bottom", "so_far") == expected


def test_hot_group_detection_requires_large_share_of_rows(spark):
    df = spark.range(90_000)
    assert not ordering.has_hot_group(df.selectExpr("id % 5000 AS owner"), ["owner"])
    assert ordering.has_hot_group(df.selectExpr("id * (id % 3) AS owner"), ["owner"])


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join(spread_spark, rows, inclusive, group_handling):
    probes, events = rows[:150], rows[150:]
    joined_df = ordering.as_of_join_max(
        create_df(spread_spark, "id int, owner string, at int", probes),
        create_df(spread_spark, "best int, owner string, at int", events),
        ["owner"],
        at="at",
        value="best",
        inclusive=inclusive,
    )
    expected = dict.fromkeys(range(150))
    for row_id, owner, at in probes:
        if owner is not None and at is not None:
            candidates = [
                n
                for n, o, t in events
                if o == owner and t is not None and t < at + inclusive
            ]
            expected[row_id] = max(candidates, default=None)
    assert collect_by_key(joined_df, "id", "best") == expected


def test_top_n_applies_partial_limit_before_shuffle(spark, rows):
    top_df = ordering.top_n_per_group(
        create_df(spark, SCHEMA, rows), ["owner"], ["id"], 2, "place"
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    expected = {
        r[0]: n
        for group in group_by_owner(rows).values()
        for n, r in enumerate(group[:2], 1)
    }
    assert collect_by_key(top_df, "id", "place") == expected


def test_quantiles_are_exact(spread_spark, rows, group_handling):
    df = create_df(spread_spark, SCHEMA, rows)
    interpolated = exact_quantiles(df, ["owner"], "value", p50=0.5, p90=0.9)
    interpolated = collect_by_key(interpolated, "owner", "size", "mean", "p50", "p90")
    discrete = exact_quantiles(df, ["owner"], "value", interpolate=False, p50=0.5)
    discrete = collect_by_key(discrete, "owner", "p50")
    medians = collect_by_key(
        exact_medians(df, ["owner"], "id", "value"), "owner", "id", "value"
    )
    for owner, members in group_by_owner(rows).items():
        values = [value for _, _, value in members if value is not None]
        if not values:
            assert owner not in interpolated and medians[owner][1] is None
            continue
        expected = (len(values), np.mean(values), *np.quantile(values, [0.5, 0.9]))
        assert interpolated[owner] == pytest.approx(expected)
        assert discrete[owner] == statistics.median_low(values)
        assert medians[owner] == (
            np.median([row[0] for row in members]),
            np.median(values),
        )


def test_attaching_group_aggregates_uses_skew_join(spread_spark):
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overridden(spread_spark, settings):
        skewed_df = spread_spark.range(0, 20_000, 1, 4).selectExpr(
            "id", "least(id, 99) AS k"
        )
        joined_df = attach(skewed_df, skewed_df.groupBy("k").count(), ["k"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_range_join_handles_intervals_of_any_length(spread_spark):
    rng = random.Random(3)
    origin = datetime(1969, 12, 31, 22)
    durations = [-60, 0, 1e-6, 59, 60, 960, 15_360, 86_400, 1e7, 2e11]

    def random_timestamp():
        return origin + timedelta(minutes=rng.randrange(300))

    intervals = [
        (n, rng.choice([1, 1, 2, None]), random_timestamp()) for n in range(60)
    ]
    intervals = [
        (*row, row[2] + timedelta(seconds=rng.choice(durations))) for row in intervals
    ]
    points = [(n, rng.choice([1, 2, 3, None]), random_timestamp()) for n in range(200)]
    joined_df = range_join(
        create_df(
            spread_spark,
            "point int, who int, at timestamp_ntz",
            [*points, (-1, 1, None)],
        ),
        create_df(
            spread_spark,
            "span int, who int, opens timestamp_ntz, closes timestamp_ntz",
            [*intervals, (-1, 1, origin, None)],
        ),
        "who",
        at="at",
        start="opens",
        end="closes",
    )
    assert collect_tuples(joined_df, "point", "span") == [
        (point_id, interval_id)
        for point_id, point_key, at in points
        for interval_id, interval_key, start, end in intervals
        if point_key is not None and point_key == interval_key and start <= at < end
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(100, 220), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((49, leaf) for leaf in range(10, 50)),
        (1, 2),
        (2, 1),
    ]
    nodes_df = create_df(
        spark, "node int", [(n,) for n in [0, 1, 2, *range(10, 50), *chain]]
    )
    components_df = graphs.connected_components(
        nodes_df, create_df(spark, "a int, b int", edges)
    )
    assert collect_by_key(components_df, "node", "component", "component_size") == {
        0: (0, 1),
        **dict.fromkeys([1, 2], (1, 2)),
        **dict.fromkeys(range(10, 50), (10, 40)),
        **dict.fromkeys(chain, (100, 120)),
    }


@pytest.mark.parametrize("small_group", [1, 4, 100])
def test_count_neighbours_deduplicates_across_overlapping_groups(spark, small_group):
    rng = random.Random(11)
    groups = [
        set(rng.sample(range(60), size)) for size in [30, 25, 6, 5, 1, *[2, 3, 4] * 8]
    ]
    memberships = [
        (node, group_id) for group_id, members in enumerate(groups) for node in members
    ]
    counts_df = graphs.count_neighbours(
        create_df(spark, "node int, group int", memberships), small_group
    )
    neighbourhoods = {
        node: set().union(*(g for g in groups if node in g)) for node in range(60)
    }
    expected = {
        node: len(members) - 1
        for node, members in neighbourhoods.items()
        if len(members) > 1
    }
    assert collect_by_key(counts_df, "node", "neighbours") == expected


@pytest.mark.parametrize("assemblies", [1, 2])
def test_count_neighbours_avoids_pairwise_join_on_large_groups(
    spark, monkeypatch, assemblies
):
    rng, large_group = random.Random(3), range(600)
    small_groups = [rng.sample(large_group, 20) for _ in range(60)]
    groups = [large_group] * assemblies + [*small_groups, [0, 600]]
    memberships = [
        (node, group_id) for group_id, members in enumerate(groups) for node in members
    ]
    join_input_counts = []
    original_attach = graphs.attach

    def attach_spy(df, *args):
        join_input_counts.append(df.count())
        return original_attach(df, *args)

    monkeypatch.setattr(graphs, "attach", attach_spy)
    counts_df = graphs.count_neighbours(
        create_df(spark, "node int, group int", memberships)
    )
    assert collect_by_key(counts_df, "node", "neighbours") == dict.fromkeys(
        large_group, 599
    ) | {0: 600, 600: 1}
    assert max(join_input_counts) <= 60 * 20 * 20
