"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles.  One hash deals the set into equal bins, and the least
value of each bin is a signature slot; an empty bin borrows from the first filled one in an order of its
own, so that two sets agree in a slot with the probability of their Jaccard similarity, however few shingles
they have.  Documents that agree in a whole band of slots share a bucket.  Each bucket adds edges from one
centre to its members only, never between all pairs.  These stars join into candidate groups, and within each group
exact intersections of the full sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.graph import connected_components
from refinery.llm.wordhash import mix, slices, words
from refinery.runtime import new_workspace, ship_with_tasks

ship_with_tasks(__name__)

# 40 bands of 8 slots: a pair at similarity 0.85 shares no bucket with a probability of 3 in a million.
BANDS, ROWS = 40, 8
# Documents compared with each other at once; a larger group is compared block by block.
BLOCK = 512

_SLOTS = BANDS * ROWS
_EDGES = (np.arange(_SLOTS, dtype=object) * (1 << 64) // _SLOTS).astype(np.uint64)
_PROBES = np.argsort(mix(np.arange(_SLOTS * _SLOTS, dtype=np.uint64)).reshape(_SLOTS, _SLOTS), axis=1)
_COLUMN = np.arange(1, 2 * _SLOTS + 1, 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row: ``size`` words each, lower-cased for A-Z; a shorter
    text is one shingle, and a text without words has none."""
    hashes, bounds = words(texts, lower=True)
    step = np.uint64(0xA24BAED4963EE407)

    def joined(w: np.ndarray, k: int) -> np.ndarray:
        total = np.zeros(len(w) - k + 1, dtype=np.uint64)
        for i in range(k):
            total = total * step + w[i:len(w) - k + 1 + i]
        return mix(total + np.uint64(k))

    every = joined(hashes, size) if len(hashes) >= size else hashes[:0]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= size:
            yield np.unique(every[lo:hi - size + 1])
        else:
            yield joined(hashes[lo:hi], hi - lo) if hi > lo else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The signature slots of a sorted, non-empty shingle set."""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    slots = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _PROBES[empty]
        slots[empty] = slots[order[np.arange(len(empty)), np.argmax(filled[order], axis=1)]]
    return slots


def _signatures(shingle_words: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("buckets", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n, a, b, buckets = [], [], [], []
                for s in shingle_sets(part.column("text"), shingle_words):
                    n.append(len(s))
                    a.append(np.add.reduce(mix(s)) if len(s) else np.uint64(0))
                    b.append(np.bitwise_xor.reduce(mix(s + np.uint64(7))) if len(s) else np.uint64(0))
                    if len(s):
                        bands = (mix(signature(s)) * _COLUMN).reshape(BANDS, ROWS)
                        buckets.append(mix(np.add.reduce(bands, axis=1)).view(np.int64))
                    else:
                        buckets.append(np.zeros(0, np.int64))
                ends = np.cumsum([0, *map(len, buckets)]).astype(np.int32)
                yield pa.record_batch([
                    part.column("id"), pa.array(n, pa.int64()),
                    *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(buckets))),
                ], schema=schema)

    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), shingle_words)]
                yield pa.record_batch([part.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one that it is connected with through links: pairs with
    ``100 * intersection >= percent * union``."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((m, m), dtype=np.float64)
    width = 2048
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (lo, lo + width))
        present = np.zeros((m, width), dtype=np.float32)
        present[owner[a:b], column[a:b] - lo] = 1
        common += present @ present.T
    link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.full(m, -1)
    for i in range(m):
        front = np.array([i]) if root[i] < 0 else np.zeros(0, int)
        while len(front):
            root[front] = i
            front = np.flatnonzero(link[front].any(axis=0) & (root < 0))
    return root


def _confirm(percent: int):
    """Links within each group of rows that arrive together; a group's rows follow each other."""

    def edges(ids: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        root, ids = linked(sets, percent), np.array(ids)
        joined = np.flatnonzero(root != np.arange(len(ids)))
        return ids[root[joined]], ids[joined]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def done() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in edges(ids, sets)], names=["a", "b"])

        for batch in batches:
            names = [batch.column(c).to_pylist() for c in ("grp", "i", "j", "id")]
            for *at, doc, s in zip(*names, batch.column("shingles")):
                if at != key:
                    yield from done()
                    key, ids, sets = at, [], []
                ids.append(doc)
                sets.append(np.frombuffer(s.as_buffer(), dtype=np.uint64).copy())
        yield from done()

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are linked, directly or through others.

    Two documents are linked when ``100 * intersection >= percent * union`` of their sets of distinct
    ``shingle_words``-word shingles.  Returns one row per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable, its own included) and ``kept`` (it is that smallest id).

    Ids are unique bigints; a row whose id is NULL comes back with NULL component, kept and linked with
    nothing.  A text that is NULL or has no words has an empty set and is linked with nothing.  Equal sets
    (copies, or texts that differ in case or spacing) are one node.  Other columns of ``docs`` are ignored,
    whatever their names; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "near-duplicates")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(texts.mapInArrow(_signatures(shingle_words),
                                    "id long, n_shingles long, set_a long, set_b long, buckets array<long>"),
                   "signatures")
    # Copies first: one node for each distinct set.
    same = ["n_shingles", "set_a", "set_b"]
    nodes = saved(signed.filter("n_shingles > 0 and id is not null").groupBy(*same)
                  .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "nodes")
    entries = (signed.join(nodes.select(F.col("node").alias("id")), "id", "left_semi")
               .select("id", F.explode("buckets").alias("bucket")))
    centres = entries.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).filter("centre < last")
    stars = entries.join(centres, "bucket").filter("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    groups = connected_components(stars)
    groups = saved(groups.union(groups.select("component", "component").distinct()).toDF("id", "grp"), "groups")
    # Exact sets of the candidates, each shipped once, or once for each other block of a large group.
    blocks = groups.groupBy("grp").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    sets = texts.join(groups.select("id"), "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.expr("filter(sequence(0L, blocks - 1), x -> x <> own or blocks = 1)")
    placed = (groups.join(blocks, "grp").withColumn("own", own).withColumn("other", F.explode(others))
              .select("id", "grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = (sets.join(placed, "id").repartition("grp", "i", "j").sortWithinPartitions("grp", "i", "j", "id")
             .select("grp", "i", "j", "id", "shingles").mapInArrow(_confirm(percent), "a long, b long"))
    final = connected_components(links)
    # Only sets with copies or links need a name from elsewhere; any other document is its own group.
    named = (nodes.join(final.withColumnRenamed("id", "node"), "node", "left")
             .filter("copies > 1 or component is not null")
             .select(*same, F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return (signed.select("id", *same).join(named, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
