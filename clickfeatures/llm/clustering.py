"""Clusters of embedding vectors around centroids, found by Orchard's search.

Every centroid lists the others by distance. A vector starts at one centroid
and goes down its list; on meeting a centroid nearer to the vector it goes on
with the list of that one. Centroids more than twice as far from the current
one as the vector is cannot be nearer, so the search ends there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.llm.tables import stored
from clickfeatures.llm.vectors import as_matrix, whole_number_vectors

CLUSTERS, ROUNDS = 16, 3


class Clusters(NamedTuple):
    """`members` has id, cluster and distance; `centroids` has cluster, centroid and inertia."""

    members: DataFrame
    centroids: DataFrame


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each point; the smaller number wins a tie."""
    apart = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
    lists = np.argsort(apart, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    distance = ((points - centroids[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(centroids)), bool)
    seen[:, 0] = True
    place, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(rows := rows[place[rows] < len(centroids)]):
        near = lists[best[rows], place[rows]]
        within = apart[best[rows], near] <= 4 * distance[rows]
        rows, near = rows[within], near[within]
        place[rows] += 1
        new = ~seen[rows, near]
        row, other = rows[new], near[new]
        seen[row, other] = True
        found = ((points[row] - centroids[other]) ** 2).sum(axis=1)
        better = (found < distance[row]) | ((found == distance[row]) & (other < best[row]))
        row = row[better]
        best[row], distance[row], place[row] = other[better], found[better], 0
    return best, distance


def _sums(points: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
    """Sum and count of each component of each cluster: one number a cluster and component leaves a task."""
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            rows = as_matrix(batch.column(0), size)
            cluster, _ = nearest_centroids(rows, centroids)
            np.add.at(sums, cluster, rows.astype(np.int64))
            members += np.bincount(cluster, minlength=count)
        cluster, component = np.indices(sums.shape).reshape(2, -1)
        columns = [cluster, component, sums.ravel(), members.repeat(size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total", "members"])

    parts = points.select("vector").mapInArrow(add, "cluster long, component long, total long, members long")
    rows = parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("members")).collect()
    return {(r[0], r[1]): (r[2], r[3]) for r in rows}


def cluster_vectors(
    rows: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = 64,
    size: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clusters:
    """K-means clusters of all vectors that have `size` finite components.

    Components are taken as floor(scale * x), and centroids are floored means,
    so results don't depend on how rows are spread; squared distances must
    stay below 2**53. The first centroids are the vectors with the smallest
    SHA-256 of "seed:id"; repeated rows count each time, null ids come last.
    Each round assigns all vectors and moves the centroids; a centroid without
    vectors stays. Fewer vectors than `clusters` give fewer centroids, and an
    empty table gives two empty ones. Only the centroids travel to the driver
    and to every task.
    """
    spark = rows.sparkSession
    points = stored(whole_number_vectors(rows, scale, size, id_col, vector_col), "vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(place.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], float).reshape(-1, size)
    for _ in range(rounds if len(first) else 0):
        for (cluster, component), (total, members) in _sums(points, centroids).items():
            if members:
                centroids[cluster, component] = total // members

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(as_matrix(batch.column(1), size), centroids)
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    members = stored(points.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r[0]: r[1] for r in members.groupBy("cluster").agg(F.sum("distance")).collect()}
    table = [(i, [int(x) for x in c], inertia.get(i, 0)) for i, c in enumerate(centroids)]
    return Clusters(members, spark.createDataFrame(table, "cluster int, centroid array<long>, inertia long"))
