import collections
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm.shards import balanced_shards, document_shards, pack


def test_pack_balances_every_quantity():
    rng = np.random.default_rng(3)
    weights = np.stack([rng.lognormal(7, 1.5, 5000), rng.lognormal(5, 1, 5000), np.ones(5000)], axis=1)
    where = pack(weights, 16)
    for column in weights.T:
        filled = np.bincount(where, column, minlength=16)
        assert filled.max() / filled.mean() < 1.01 and filled.min() / filled.mean() > 0.99


def test_documents(spark, documents, table_folder):
    rows = document_shards(spark, table_folder(documents=documents)).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
    assert sorted(slots) == list(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_small_groups_stay_together_and_a_hot_one_is_split(spark):
    rows = [(i, f"text number {i // 3}") for i in range(30000)] + [(i, "hot") for i in range(30000, 45000)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string")).join(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    by = got.groupBy("text").agg(F.count_distinct("shard").alias("shards")).collect()
    assert all(r.shards == (16 if r.text == "hot" else 1) for r in by)
    sizes = [r.n for r in got.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert max(sizes) < 1.02 * min(sizes)


@pytest.mark.parametrize("rows", [100, 1000, 10000])
def test_pairs_stay_together_in_small_and_large_tables(spark, rows):
    docs = spark.createDataFrame([(i, f"text number {i // 2 % (rows // 2)}") for i in range(rows)], "doc_id long, text string")
    got = balanced_shards(docs)
    assert got.join(docs, "doc_id").groupBy("text").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count() == 0
    counts = [r["count"] for r in got.groupBy("shard").count().collect()]
    assert len(counts) == 16 and max(counts) - min(counts) <= 2


def test_empty_table(spark, documents):
    assert balanced_shards(documents.filter("false")).count() == 0
