import math
import random

from refinery.llm import term_search
from refinery.llm.term_search import embedding_matches, top_matches


def brute_force(rows, asks, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(asks, whole):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch, data_root):
    rng = random.Random(2)
    rows = [(i, [rng.choice((0.0, rng.uniform(-1, 1))) for _ in range(rng.choice((8, 8, 8, 5)))]) for i in range(400)]
    rows += [(i, [0.5] * 8) for i in range(400, 450)] + [(450, None), (451, [None, 1.0]), (452, [float("nan")]), (453, [float("inf")]), (None, [1.0]), (454, [])]
    monkeypatch.setattr(term_search, "CANDIDATES", 100)
    monkeypatch.setattr(term_search, "QUERIES", 7)
    got = top_matches(spark.createDataFrame(rows, "v long, e array<float>"), "v % 10 = 0", 5, "v", "e")
    exact = [(i, v and [x if x is None else float(__import__("numpy").float32(x)) for x in v]) for i, v in rows]
    assert sorted(map(tuple, got.collect())) == brute_force(exact, lambda i: i % 10 == 0, 5)


def test_embeddings_few_rows_and_none(spark, data_root, table_folder):
    vectors = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    assert sorted(map(tuple, embedding_matches(spark, table_folder(embeddings=vectors)).collect())) == brute_force(rows, lambda i: i % 50 == 0, 5)
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "v long, e array<double>")
    assert [tuple(r) for r in top_matches(few, "v = 0", 5, "v", "e").collect()] == [(0, 1, 1, 131072)]
    assert top_matches(few.filter("false"), "v = 0", 5, "v", "e").count() == 0
