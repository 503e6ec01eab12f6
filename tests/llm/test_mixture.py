import collections

from pyspark.sql import functions as F

from refinery.llm import mixture
from refinery.llm.mixture import document_mixture, mix_sources, mixed_texts, source_targets


def water_fill(sizes, weights, most):
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets(spark):
    for sizes in ({"a": 1000, "b": 10, "c": 30, None: 200}, {"a": 5, "B": 5}, {"x": 0, "y": 7}, {"a": 1, "b": 2, "c": 3, "d": 900, "e": 4}):
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (1, 2, 3), 3)
        want = water_fill(sizes, (1, 2, 3), 3)
        assert {r.source: round(r.target, 6) for r in got.collect()} == {s: round(t, 6) for s, t in want.items()}


def test_documents(spark, documents, table_folder):
    folder = table_folder(documents=documents)
    rows = document_mixture(spark, folder).collect()
    source = {r.doc_id: r.source for r in documents.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(source)
    taken, target = collections.Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-3
    for s in target:
        assert abs(taken[s] - target[s]) <= max(4 * 128, 0.03 * target[s]), s
    assert sorted(rows) == sorted(document_mixture(spark, folder).collect())


def test_every_slot_is_filled_once(spark, documents):
    spans, _ = mix_sources(documents)
    words = spans.groupBy("shard", "slot").agg(F.sum("words").alias("n")).collect()
    assert max(r.n for r in words) <= 128
    slots = sorted((r.shard, r.slot) for r in words)
    assert len(slots) >= slots[-1][1]


def test_texts_hold_the_spans(spark, documents):
    spans, rows = mix_sources(documents)
    want = {r.doc_id: r.n for r in spans.groupBy("row").agg(F.sum("words").alias("n")).join(rows, "row").collect()}
    mixed = mixed_texts(documents)
    assert mixed.columns == documents.columns
    assert {r.doc_id: len(r.text.split()) for r in mixed.filter("doc_id < 900000").collect()} == {d: n for d, n in want.items() if d < 900000}
    assert mix_sources(documents.filter("false"))[1].count() == 0 and mixed_texts(documents.filter("false")).count() == 0


def test_shards_draw_their_sources(spark, monkeypatch):
    """Counts over the shards spread like a multinomial draw, and their sums are the targets."""
    monkeypatch.setattr(mixture, "SHARD_SLOTS", 50)
    docs = spark.createDataFrame([(i, "a" if i % 4 else "b", "word " * 128) for i in range(4000)], "doc_id long, source string, text string")
    spans, rows = mix_sources(docs, weights=(1, 1), most=3)
    source = rows.select("row", F.when(F.col("doc_id") % 4 != 0, "a").otherwise("b").alias("source"))
    counts = spans.join(source, "row").groupBy("source", "shard").count().toPandas().pivot_table(index="shard", columns="source", values="count", fill_value=0)
    assert abs(counts["a"].sum() - 2000) <= 1 and abs(counts["b"].sum() - 2000) <= 1 and len(counts) == 80
    # The variance of a draw of 2000 slots over 80 shards is near 25; with equal strata it would be below 1.
    assert 12 < counts["a"].var() < 45 and 12 < counts["b"].var() < 45
    slots = spans.select("shard", "slot").distinct().groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert all(r.n == r.last + 1 for r in slots)


def test_columns_with_clashing_names(spark, documents):
    names = ["key", "copy", "spans", "units", "taken", "rest", "row"]
    docs = documents.select("*", *(F.lit(n).alias(n) for n in names))
    mixed = mixed_texts(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0 and mixed.select(*names).distinct().collect() == [tuple(names)]
