"""Exact k-means over integer vectors, with identical results on any number of executors.

The nearest centroid is found by pairwise comparisons. Centroid j is closer to x than centroid i if
and only if x lies on j's side of their bisector: 2 (c_j - c_i) . x > |c_j|^2 - |c_i|^2. The best
centroid so far is therefore compared with each later one by a single linear sign test, and the
distance is computed only for the nearest.

Vectors are never shuffled. Each iteration scans the materialized vectors once, and each task emits
one partial sum per cluster and dimension, regardless of cluster skew.
"""

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.llm.corpus import require
from heatgrade.sources.scratch import materialize

Centroids = list[list[int]]

# Every task holds the normal vectors of all centroid pairs. This caps them at 128 MiB.
MAX_NORMAL_COMPONENTS = 2**24

_LONG_LIMIT = 2**63
_EXACT_SUM_TYPE = "decimal(38,0)"


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    `members` has the input rows with their `cluster` and squared `distance`. `clusters` has one
    row per `cluster` with its `centroid`, `size`, `cluster_inertia` (the sum of its members'
    squared distances) and `inertia` (the same sum over all clusters).
    """

    members: DataFrame
    clusters: DataFrame


class Bisectors(NamedTuple):
    """Bisecting hyperplanes: x is closer to j than i if `normals[i, j] . x > thresholds[i, j]`."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: Centroids) -> "Bisectors":
        """Build the bisectors of all centroid pairs."""
        centres = _widen_if_overflow(np.array(centroids, np.int64, ndmin=2))
        norms = (centres * centres).sum(axis=1)
        return cls(
            centres,
            2 * (centres[None] - centres[:, None]),
            norms[None] - norms[:, None],
        )

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lower index."""
        nearest = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            projections = (self.normals[nearest, candidate] * points).sum(axis=1)
            nearest[projections > self.thresholds[nearest, candidate]] = candidate
        return nearest

    def distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centroid."""
        diffs = points - self.centroids[clusters]
        return (diffs * diffs).sum(axis=1)


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Convert each component x to the 64-bit integer floor(`scale` * x), or null if not finite."""

    def quantise_component(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(embedding, quantise_component)


def cluster_vectors(
    df: DataFrame, dimensions: int, k: int, rounds: int, seed: int = 0
) -> ClusteringResult:
    """Cluster rows with an `id` and an integer array `vector`, preserving their other columns.

    Rows are dropped if their vector is null, has the wrong length or contains a null. Duplicate
    rows are not removed. Centroids are initialised to the vectors with the smallest SHA-256 of
    `<seed>:<id>`, with null ids last and ties broken by vector. Each iteration updates a centroid
    to the mean of its vectors, rounded down; an empty cluster keeps its centroid. With fewer than
    `k` vectors there is one cluster per vector, so an empty table yields none. A distance or
    inertia that overflows 64 bits is null.
    """
    require(k >= 1 and dimensions >= 1, "k and dimensions must be positive")
    require(
        k * k * dimensions <= MAX_NORMAL_COMPONENTS,
        "too many centroids for their bisectors",
    )
    is_valid = (F.size("vector") == dimensions) & F.forall("vector", F.isnotnull)
    points = materialize(df.filter(is_valid))
    centroids = _init_centroids(points, k, seed)
    for _ in range(rounds if centroids else 0):
        previous = centroids
        centroids = _update_centroids(points, centroids)
        if centroids == previous:
            break
    members = assign_clusters(points, centroids)
    return ClusteringResult(members, _summarise_clusters(members, centroids))


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add or replace the nearest `cluster` of each `vector`, and its squared `distance`."""

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bisectors = Bisectors.between(centroids)
        for vectors in batches:
            matrix = _to_matrix(vectors, len(centroids[0]))
            clusters = bisectors.winners(matrix)
            distances = _to_long_array(bisectors.distances(matrix, clusters))
            yield pa.StructArray.from_arrays(
                [clusters, distances], ["cluster", "distance"]
            )

    assignment = F.arrow_udf(assign_batches, "cluster int, distance long")("vector")
    return points.withColumns(
        {name: assignment[name] for name in ("cluster", "distance")}
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    sort_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256
    ).alias("lot")
    sample = (
        points.select(sort_key, "vector")
        .orderBy(F.asc_nulls_last("lot"), "vector")
        .limit(k)
    )
    return [row.vector for row in sample.collect()]


def _update_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Run one k-means iteration and return the updated centroids."""
    shape = len(centroids), len(centroids[0])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors.between(centroids)
        sums = np.zeros(shape, object)
        sizes = np.zeros(shape[0], np.int64)
        for batch in batches:
            matrix = _to_matrix(batch["vector"], shape[1])
            clusters = bisectors.winners(matrix)
            sizes += np.bincount(clusters, minlength=shape[0])
            for cluster in np.unique(clusters):
                sums[cluster] += matrix[clusters == cluster].sum(axis=0).astype(object)
        yield pa.record_batch(
            {
                "cell": np.arange(sums.size),
                "sum": pa.array(map(Decimal, sums.flat), pa.decimal128(38)),
                "size": sizes.repeat(shape[1]),
            }
        )

    totals = (
        points.select("vector")
        .mapInArrow(
            compute_partial_sums, f"cell long, sum {_EXACT_SUM_TYPE}, size long"
        )
        .filter("size > 0")
        .groupBy("cell")
        .agg(F.sum("sum"), F.sum("size"))
    )
    updated = [list(centroid) for centroid in centroids]
    for flat_index, total, size in totals.collect():
        cluster, dimension = divmod(flat_index, shape[1])
        updated[cluster][dimension] = int(total) // size
    return updated


def _summarise_clusters(members: DataFrame, centroids: Centroids) -> DataFrame:
    sizes = np.zeros(len(centroids), np.int64)
    inertias = np.zeros(len(centroids), object)
    # A distance that overflowed 64 bits (null) must make every sum that includes it overflow too.
    distance = F.coalesce(
        F.col("distance").cast(_EXACT_SUM_TYPE), F.lit(Decimal(_LONG_LIMIT))
    )
    totals = members.groupBy("cluster").agg(F.count("*"), F.sum(distance))
    for cluster, size, inertia in totals.collect():
        sizes[cluster], inertias[cluster] = size, int(inertia)
    summary = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": pa.array(centroids, pa.list_(pa.int64())),
        "size": sizes,
        "cluster_inertia": _to_long_array(inertias),
        "inertia": _to_long_array(np.full(len(centroids), inertias.sum(), object)),
    }
    return members.sparkSession.createDataFrame(pa.table(summary))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return _widen_if_overflow(
        vectors.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)
    )


def _widen_if_overflow(points: np.ndarray) -> np.ndarray:
    """Convert the points to Python integers if a sign test could overflow 64 bits."""
    max_abs = max(int(points.max(initial=0)), -int(points.min(initial=0)))
    return (
        points
        if 4 * max_abs**2 * points.shape[1] < _LONG_LIMIT
        else points.astype(object)
    )


def _to_long_array(values: np.ndarray) -> pa.Array:
    in_range = values < _LONG_LIMIT
    return pa.array(np.where(in_range, values, 0).astype(np.int64), mask=~in_range)
