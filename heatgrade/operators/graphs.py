"""Algorithms for graphs in which nodes are adjacent if they share a group.

The input is a membership table of `node` and `group`. The cost of connected components scales
with that table's row count, regardless of group size. For the cost of counting neighbours, see
`count_neighbours`.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.operators.joins import attach, union_all
from heatgrade.sources.scratch import distil, materialize

SMALL_GROUP_THRESHOLD = 16


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) from every member of a group to the group's smallest member."""
    hubs = (
        memberships.groupBy("group")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b != last")
    )
    return attach(memberships, hubs, ["group"], "inner").select(
        F.col("node").alias("a"), "b"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a `component`, identified by its smallest member, and `component_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges every node into a neighbour chosen by hash. The graph
    shrinks by a constant factor each time, so even a long chain takes only O(log n) iterations.
    """
    labelled = distil(nodes.sparkSession, lambda: _label_by_contraction(nodes, edges))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return attach(labelled, components, ["label"]).drop("label")


def _label_by_contraction(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` a `label` that uniquely identifies its connected component."""
    label_mappings = []
    edges = materialize(_normalise_edges(edges))
    for seed in itertools.count():
        if edges.isEmpty():
            break
        mapping = materialize(_choose_labels(edges, seed))
        label_mappings.append(mapping)
        edges = materialize(
            _normalise_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )

    # Later iterations have fewer rows, so composing the mappings in reverse keeps the joins small.
    final_labels = None
    for mapping in reversed(
        [nodes.withColumn("label", F.col("node")), *label_mappings]
    ):
        final_labels = (
            mapping
            if final_labels is None
            else _relabel(mapping, "label", final_labels)
        )
    return final_labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node in `edges` with the lowest-hash node among itself and its neighbours."""
    min_endpoint = F.least(*(_hash_priority(endpoint, seed) for endpoint in ("a", "b")))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("winner")
        )
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("label"))
    )


def _hash_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("node")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_new"))
    labelled = attach(df, mapping, [column])
    return labelled.withColumn(column, F.coalesce("_new", column)).drop("_new")


def count_neighbours(
    memberships: DataFrame, small_group_threshold: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Count the distinct other nodes that share a group with each `node`, omitting isolated nodes.

    `memberships` must be deduplicated. A node's primary (largest) group, `home`, is counted by its
    size and never expanded into pairs. Only its secondary groups are expanded, to find neighbours
    outside the primary group. This runs in three size tiers: the few very large groups, those with
    more than `small_group_threshold` members, and the rest. Nodes with the same primary group and
    the same groups up to a given tier form a cohort, and that tier is expanded once per cohort.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    sized_memberships = materialize(
        attach(memberships, group_sizes, ["group"]).filter("size > 1")
    )
    primary_groups = sized_memberships.groupBy("node").agg(
        F.max(F.struct("size", "group"))["group"].alias("home"),
        (F.max("size") - 1).alias("neighbours"),
    )
    secondary_groups = materialize(
        attach(sized_memberships, primary_groups.drop("neighbours"), ["node"]).filter(
            "group != home"
        )
    )
    members = sized_memberships.selectExpr("group", "node AS neighbour")
    primary_members = members.withColumnRenamed("group", "home")
    size = F.col("size")
    large_group_threshold = max(
        math.isqrt(sized_memberships.count()), small_group_threshold
    )
    tiers = [
        size > large_group_threshold,
        size.between(small_group_threshold + 1, large_group_threshold),
        size <= small_group_threshold,
    ]

    # A cohort is keyed by its primary group and a fingerprint of its groups in each tier so far.
    tier_cols = [f"tier_{i}" for i in range(len(tiers))]
    fingerprints = (
        _set_fingerprint(F.when(tier, F.col("group"))).alias(name)
        for name, tier in zip(tier_cols, tiers)
    )
    cohorts = materialize(secondary_groups.groupBy("node", "home").agg(*fingerprints))
    counts = [primary_groups]
    visited = [(["home"], primary_members)]
    for tier_number, is_in_tier in enumerate(tiers, start=1):
        cohort_key = ["home", *tier_cols[:tier_number]]
        representatives = cohorts.groupBy(*cohort_key).agg(F.min("node").alias("node"))
        cohort_groups = attach(
            secondary_groups.filter(is_in_tier).drop("home"),
            representatives,
            ["node"],
            "inner",
        )
        new_neighbours = (
            cohort_groups.join(members, "group")
            .select(*cohort_key, "neighbour")
            .distinct()
        )
        for parent_key, known_neighbours in visited:
            new_neighbours = attach(
                new_neighbours,
                known_neighbours,
                [*parent_key, "neighbour"],
                "left_anti",
            )
        new_neighbours = (
            materialize(new_neighbours) if tier_number < len(tiers) else new_neighbours
        )
        visited.append((cohort_key, new_neighbours))
        cohort_counts = new_neighbours.groupBy(*cohort_key).agg(
            F.count("*").alias("neighbours")
        )
        counts.append(attach(cohorts, cohort_counts, cohort_key, "inner"))
    return (
        union_all(counts).groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    )


def _set_fingerprint(value: Column) -> Column:
    """Aggregate distinct values into an order-independent 180-bit digest."""
    digest = F.sha2(value.cast("string"), 256)
    words = (
        F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
        for start in (1, 16, 31)
    )
    return F.concat_ws(":", *map(F.bit_xor, words))
