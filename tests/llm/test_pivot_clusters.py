"""Clusters by pivot distances against all distances in plain whole numbers."""

import hashlib
import math

import numpy as np

from cohortflow.llm.pivot_clusters import cluster_vectors, nearest


def plain(rows):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:16]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(4):
        placed = [(i, v, *min((far(v, c), k) for k, c in enumerate(centroids))) for i, v in kept]
        if step < 3:
            for k in range(len(centroids)):
                if mine := [v for _, v, _, c in placed if c == k]:
                    centroids[k] = [sum(x) // len(mine) for x in zip(*mine)]
    sums = {k: sum(d for _, _, d, c in placed if c == k) for k in range(len(centroids))}
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sums[c], sum(sums.values()), sha[c]) for i, _, d, c in placed)


def test_clusters_equal_a_plain_search(spark):
    draw = np.random.default_rng(5)
    middle = draw.normal(size=(6, 64))
    rows = [(i, (middle[i % 6] + draw.normal(size=64) * 0.4).astype(np.float32).tolist()) for i in range(400)]
    # Made-up odd rows: copies, ties, nulls and wrong lengths.
    rows += [(400 + i, rows[3][1]) for i in range(40)] + [(440, [0.0] * 64), (441, [0.0] * 63), (442, None), (443, [None] + [0.0] * 63),
                                                          (444, [float("nan")] * 64), (445, [float("inf")] * 64), (446, []), (447, [1000.0] * 64)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string").repartition(4)
    assert sorted(map(tuple, cluster_vectors(table).collect())) == plain(rows)


def test_few_vectors_repeated_ids_and_empty_tables(spark):
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (2, [-0.25] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cluster_vectors(table).collect())) == plain(rows)
    assert cluster_vectors(table.where("false")).count() == 0


def test_bounds_pass_over_centroids_without_changing_the_result():
    draw = np.random.default_rng(2)
    vectors, centroids = draw.integers(-60, 60, (2000, 64)), draw.integers(-60, 60, (16, 64))
    vectors[:1000] = centroids[draw.integers(0, 16, 1000)] + draw.integers(-2, 3, (1000, 64))
    table = np.sqrt(((vectors[:, None] - centroids[None]) ** 2).sum(-1))
    moved = centroids + draw.integers(-1, 2, centroids.shape)
    moved[5] = moved[9]
    distance = ((vectors[:, None] - moved[None]) ** 2).sum(-1)
    cluster, best = nearest(vectors, table, moved, centroids)
    assert (cluster == distance.argmin(1)).all() and (best == distance.min(1)).all()
