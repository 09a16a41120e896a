"""Cluster vectors around centroids, skipping distances that a table of pivot distances rules out.

Each vector stores its distances to a few fixed pivots once. By the triangle inequality, the difference between
a vector's and a centroid's distance to the same pivot is never more than the distance between the two. In every
round, a centroid whose largest such difference exceeds the distance to the best centroid so far cannot be the
nearest and is passed over. The others are compared exactly, in whole numbers, so results do not depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

#: Components of a vector, and steps that one unit of a component is divided into.
WIDTH, STEPS = 64, 64
CENTROIDS, ROUNDS, SEED = 16, 3, 1
#: Components from here on would not leave room for exact sums in 64 bits.
LIMIT = 2.0**20


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``centroids`` for each of ``vectors``, the first among equals, and its squared distance.

    All are rows of whole numbers; ``to_pivots`` holds the distance of each vector to each of ``pivots``.
    """
    between = np.sqrt(_squares(pivots[:, None], centroids[None]))
    bound = np.zeros((len(vectors), len(centroids)))
    for p, distances in enumerate(between):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - distances), out=bound)
    # Roots are rounded, so a bound only counts if it is larger by more than that.
    bound = bound * (1 - 1e-9) - 1e-6
    cluster = bound.argmin(axis=1)
    best = _squares(vectors, centroids[cluster])
    guess = cluster.copy()
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, c] <= np.sqrt(best)) & (guess != c))
        distance = _squares(vectors[left], centroid)
        closer = (distance < best[left]) | ((distance == best[left]) & (c < cluster[left]))
        cluster[left[closer]], best[left[closer]] = c, distance[closer]
    return cluster, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per clustered vector: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256`` of the cluster's final centroid.

    Components are multiplied by 64 and rounded down. Vectors take part if they have 64 components and none is null,
    NaN, infinite or 2^20 and more in size; the others are left out. The 16 vectors whose ids hash lowest are the
    first centroids, and three rounds of moving them to the mean of their vectors, rounded down, follow. Fewer
    vectors than that make fewer centroids. A centroid that no vector is nearest to stays where it is. Rows that
    repeat an id, and a null id, count like any other row. Other columns are ignored. An empty table gives an
    empty result.
    """
    numbers = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)
    kept = numbers.where((F.size("vector") == WIDTH) & F.forall("vector", fits))
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.select(order.alias("order"), "vector").orderBy("order", "vector").limit(CENTROIDS).collect()
    centroids = np.floor(STEPS * np.array([row["vector"] for row in first]).reshape(-1, WIDTH)).astype(np.int64)
    pivots = centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(STEPS * _matrix(batch.column("vector"), float)).astype(np.int64)
            table = np.sqrt(np.stack([_squares(whole, pivot) for pivot in pivots], axis=1))
            lists = lambda x, kind: pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel(), kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lists(whole, pa.int32()), lists(table, pa.float64())], ["id", "vector", "to_pivots"])

    kind = kept.schema["id"].dataType.simpleString()
    measured = saved(kept.mapInArrow(measure, f"id {kind}, vector array<int>, to_pivots array<double>"), "pivot-table")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch.column("vector"), np.int64)
        return whole, *nearest(whole, _matrix(batch.column("to_pivots"), float), centroids, pivots)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per cluster, the sum of every component and, as one component more, the number of vectors."""
        total = np.zeros((len(centroids), WIDTH + 1), np.int64)
        for batch in batches:
            whole, cluster, _ = assigned(batch)
            np.add.at(total, cluster, np.column_stack([whole, np.ones(len(whole), np.int64)]))
        cluster, component = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, component, total)], ["cluster", "component", "total"])

    for _ in range(ROUNDS):
        total = np.zeros((len(centroids), WIDTH + 1), np.int64)
        summed = measured.mapInArrow(totals, "cluster long, component long, total long").groupBy("cluster", "component").agg(F.sum("total"))
        for cluster, component, value in summed.collect():
            total[cluster, component] = value
        count = total[:, WIDTH:]
        centroids = np.where(count > 0, total[:, :WIDTH] // np.maximum(count, 1), centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    placed = saved(measured.mapInArrow(place, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    named = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c in sorted(inertia)]
    clusters = vectors.sparkSession.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid, so its size is bounded.
    return placed.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
