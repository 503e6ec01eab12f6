import math
import random
import re
from collections import Counter

import duckdb
import numpy as np

from refinery.llm import reverse_search
from refinery.llm.reverse_search import BENCHMARK_MATCHES_SQL, Best, benchmark_matches, search


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)] + ["Straße", "ÉTÉ", "日本", "ok", "OK", "a-b", "x_1"]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary[:rng.choice((5, 67))]) for _ in range(n))

    docs = [(i, text(rng.randrange(40))) for i in range(300)] + [(i, "w1 w2 w3") for i in range(300, 330)]
    docs += [(400, None), (401, ""), (402, "?! _"), (403, "w1 " * 30000), (None, "w1 w2 w3 w4"), docs[0]]
    items = [(i, text(rng.randrange(1, 12))) for i in range(30)] + [(30, None), (31, ""), (32, "unseen"), (33, "w1 w1 w1"), (33, "w1 w1 w1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "'x' AS item").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "2 AS number")
    want = brute_force(docs, items, 4)
    assert sorted(map(tuple, search(frame, asked, 4).collect())) == want
    for name, value in (("ITEM_BYTES", 200), ("CELLS", 100), ("MEETINGS", 50)):  # several indexes, small batches
        monkeypatch.setattr(reverse_search, name, value)
    assert sorted(map(tuple, search(frame, asked, 4).collect())) == want
    assert search(frame.filter("false"), asked, 4).count() == 0 == search(frame, asked.filter("false"), 4).count()


def test_best_keeps_ties_by_id():
    best, rng = Best(3, 2), np.random.default_rng(1)
    item, doc, score = rng.integers(0, 3, 500), rng.permutation(500), rng.integers(0, 4, 500)
    for at in range(0, 500, 7):
        best.add(item[at:at + 7], doc[at:at + 7], score[at:at + 7])
    want = [row for n in range(3) for row in sorted((-s, d) for i, d, s in zip(item, doc, score) if i == n)[:2]]
    assert list(zip(-best.score, best.id)) == want


def test_documents_equal_reference_sql(spark, data_root):
    for folder in ("odd", "sf0.01"):
        with duckdb.connect() as db:
            for table in ("documents", "benchmark"):
                db.read_parquet(f"{data_root}/{folder}/{table}.parquet").create_view(table)
            want = db.sql(BENCHMARK_MATCHES_SQL).fetchall()
        assert sorted(map(tuple, benchmark_matches(spark, f"{data_root}/{folder}").collect())) == sorted(want)
