"""Test k-means with pairwise bisector comparisons against a brute-force reference."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatgrade import ParameterError
from heatgrade.llm.clustering import Bisectors, cluster_vectors, quantise_embedding
from heatgrade.llm.queries import embedding_clusters
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.support.tables import create_df

POINT_SCHEMA = "id long, vector array<long>"


def find_nearest_centroid(vector, centroids):
    """Return the squared distance and index of the nearest centroid."""
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def reference_kmeans(rows, k, num_iterations, seed):
    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:k]]
    for _ in range(num_iterations):
        vectors_by_cluster = [[] for _ in centroids]
        for _, vector in rows:
            vectors_by_cluster[find_nearest_centroid(vector, centroids)[1]].append(
                vector
            )
        centroids = [
            [sum(values) // len(members) for values in zip(*members)] or centroid
            for members, centroid in zip(vectors_by_cluster, centroids)
        ]
    return centroids


def vectors(reach):
    return st.lists(
        st.lists(st.integers(-reach, reach), min_size=3, max_size=3), min_size=1
    )


@given(
    st.sampled_from([2, 2**29, 2**31, 2**63 - 1]).flatmap(vectors),
    vectors(2) | vectors(2**40),
)
def test_bisectors_find_lowest_index_nearest_centroid_at_any_magnitude(
    centroids, points
):
    cluster_ids = Bisectors.between(centroids).winners(np.array(points, object))
    assert cluster_ids.tolist() == [
        find_nearest_centroid(point, centroids)[1] for point in points
    ]


@pytest.mark.parametrize(
    ("k", "rounds", "reach"), [(5, 4, 3), (3, 0, 50), (4, 3, 10**8)]
)
def test_clusters_match_reference_kmeans(spread_spark, k, rounds, reach):
    rng = random.Random(k)
    rows = [(n, [rng.randint(-reach, reach) for _ in range(3)]) for n in range(90)]
    rows += [(n, rows[0][1]) for n in range(100, 150)]
    rows += [rows[1], (2, [1, 1, 1]), (None, [0, 0, 0])]
    assignments, clusters = cluster_vectors(
        create_df(spread_spark, POINT_SCHEMA, rows).repartition(4), 3, k, rounds, seed=7
    )

    centroids = reference_kmeans(rows, k, rounds, 7)
    expected = [(*row, *find_nearest_centroid(row[1], centroids)[::-1]) for row in rows]
    schema = f"{POINT_SCHEMA}, cluster int, distance long"
    assert_same_rows(assignments, create_df(spread_spark, schema, expected))
    distances = [
        [row[3] for row in expected if row[2] == cluster_id] for cluster_id in range(k)
    ]
    assert collect_tuples(clusters) == [
        (
            cluster_id,
            centroids[cluster_id],
            len(distances[cluster_id]),
            sum(distances[cluster_id]),
            sum(map(sum, distances)),
        )
        for cluster_id in range(k)
    ]
    assert "Exchange" not in get_physical_plan(assignments)


def test_drops_invalid_vectors_and_preserves_other_columns(spark):
    embeddings = [
        [0.5, -0.3],
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, -np.inf],
    ]
    df = create_df(
        spark, "id long, embedding array<double>", list(enumerate(embeddings))
    ).select(
        "id",
        quantise_embedding(F.col("embedding"), 4).alias("vector"),
        *(
            F.lit(name).alias(name)
            for name in ("cluster", "distance", "lot", "cell", "a.b")
        ),
    )
    assignments, clusters = cluster_vectors(df, 2, 8, 2)
    assert collect_tuples(assignments) == [(0, [2, -2], 0, 0, "lot", "cell", "a.b")]
    assert collect_tuples(clusters) == [(0, [2, -2], 1, 0, 0)]


def test_int64_overflow_gives_null_distance_and_exact_centroid(spark):
    df = create_df(
        spark, POINT_SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [2**62]), (4, [-5])]
    )
    assignments, clusters = cluster_vectors(df.coalesce(1), 1, 1, 1)
    assert collect_tuples(assignments, "distance") == [(None,)] * 4
    assert collect_tuples(clusters) == [(0, [(3 * 2**62 - 5) // 4], 4, None, None)]


def test_empty_input_returns_no_clusters(spark):
    assignments, clusters = cluster_vectors(create_df(spark, POINT_SCHEMA, []), 3, 2, 5)
    assert (collect_tuples(assignments), collect_tuples(clusters)) == ([], [])


def test_raises_when_bisector_normals_exceed_task_memory(spark):
    with pytest.raises(ParameterError):
        cluster_vectors(create_df(spark, POINT_SCHEMA, []), 1024, 1024, 1)
