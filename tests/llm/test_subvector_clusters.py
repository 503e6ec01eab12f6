import hashlib
import math
import random

import numpy as np

from refinery.llm import subvector_clusters
from refinery.llm.subvector_clusters import cluster, embedding_clusters


def brute_force(rows, k, rounds, dims):
    whole = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
             if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(whole, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in whole]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, at) in zip(whole, found) if at == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted(((i is None, i or 0), n, d) for (i, _), (d, n) in zip(whole, assign())), centroids


def test_equals_plain_k_means(spark, monkeypatch):
    rng = random.Random(7)
    middles = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(4)]
    rows = [(i, [float(np.float32(m + rng.gauss(0, 0.1))) for m in rng.choice(middles)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 420)] + rows[:5]  # copies, and repeated rows
    rows += [(500, None), (501, []), (502, [1.0] * 4), (503, [None] + [1.0] * 4), (504, [float("nan")] * 5), (505, [float("-inf")] * 5), (None, rows[1][1])]
    monkeypatch.setattr(subvector_clusters, "ROWS", 50)
    frame = spark.createDataFrame(rows, "v long, e array<float>").selectExpr("*", "1 AS cluster", "'x' AS id")
    for k in (1, 9, 1000):
        got, centroids = cluster(frame, k, 3, 5, "v", "e")
        want, middles = brute_force(rows, k, 3, 5)
        assert sorted(((r.v is None, r.v or 0), r.cluster, r.distance) for r in got.collect()) == want
        assert centroids.tolist() == middles
    assert cluster(frame.filter("false"), 3, 2, 5, "v", "e")[0].count() == 0


def test_large_components_do_not_overflow(spark):
    rows = [(0, [3e38, -3e38]), (1, [0.0, 0.0])]
    got, _ = cluster(spark.createDataFrame(rows, "v long, e array<float>"), 2, 2, 2, "v", "e")
    assert {r.distance for r in got.collect()} == {0}


def test_embeddings(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()]
    want, centroids = brute_force(rows, 40, 5, 64)
    got = embedding_clusters(spark, f"{data_root}/odd").collect()
    assert sorted(((False, r.vec_id), r.cluster, r.distance) for r in got) == want
    assert {r.inertia for r in got} == {sum(d for _, _, d in want)}
    for r in got:
        assert r.cluster_inertia == sum(d for _, n, d in want if n == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
