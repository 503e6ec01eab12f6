"""Ranked lexical search the other way round: an index over the questions, through which the documents stream.

A few items (questions, benchmark texts) are matched against a corpus that is far larger.  So the inverted index is built
over the items' terms and sent to all tasks.  Each document's term counts pass through it once, and every task keeps the
best few documents of each item.  The tasks' winners are merged at the end, so no text is ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.wordhash import slices, words
from refinery.runtime import new_workspace, ship_with_tasks

ship_with_tasks(__name__)

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# The most text, on average, of the items in one index; more items take several passes over the documents.
ITEM_BYTES = 4 << 20
# Postings that one batch of documents meets at once, and scores held at once.
MEETINGS, CELLS = 2_000_000, 4_000_000
COUNTS = "id long, length long, terms array<long>, counts array<long>"


class ItemIndex(NamedTuple):
    """Term number t has its hash in ``terms``; the items that hold it, and how often they do, run from ``starts[t]`` on."""

    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int


def build_index(texts: pa.Array) -> ItemIndex:
    """The inverted index over the terms of the items' texts."""
    hashes, bounds = words(texts, lower=True, apart=APART)
    terms, term = np.unique(hashes, return_inverse=True)
    item = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs, repeats = np.unique(term * max(len(texts), 1) + item, return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(terms) + 1) * max(len(texts), 1))
    return ItemIndex(terms, starts, pairs % max(len(texts), 1), repeats, len(texts))


class Best:
    """The best ``k`` documents of each item so far: highest scores, ties to smaller ids."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.item, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.zeros(n_items, np.int64)  # an item's lowest score in a full heap

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        able = (score > 0) & (score >= self.least[item])
        if not able.any():
            return
        item, doc, score = (np.concatenate([old, new[able]]) for old, new in ((self.item, item), (self.id, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = place == self.k - 1
        self.least[item[full]] = score[full]
        self.item, self.id, self.score = (x[place < self.k] for x in (item, doc, score))


def _term_counts(shared):
    """Per document its id, its number of terms, and the numbers and counts of those that the index has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = words(part.column("text"), lower=True, apart=APART)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hit = np.flatnonzero(terms[place] == hashes)
                row = np.searchsorted(bounds, hit, side="right") - 1
                pairs, counts = np.unique(row * len(terms) + place[hit], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (pairs % len(terms), counts)]
                yield pa.record_batch([part.column("id"), pa.array(np.diff(bounds)), *lists], names=["id", "length", "terms", "counts"])
    return run


def score_documents(index: ItemIndex, weights: np.ndarray, part: pa.RecordBatch, n_docs: int, n_terms: int, best: Best) -> None:
    """Passes documents' term counts through the index and keeps each item's best."""
    ids, length = part.column("id").to_numpy(), part.column("length").to_numpy()
    bounds = part.column("terms").offsets.to_numpy()
    term, count = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy()
    bounds, row = bounds - bounds[0], np.repeat(np.arange(len(ids)), np.diff(bounds))
    # Products of lengths and document counts can pass 64 bits on the way.
    norm = (25 + 75 * length.astype(object) * n_docs // n_terms).astype(np.int64)
    points = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[row]))
    meets = np.diff(index.starts)[term]
    done, upto = 0, np.concatenate([[0], np.cumsum(meets)])[bounds]
    while done < len(ids):
        end = min(done + max(1, CELLS // index.n_items), int(np.searchsorted(upto, upto[done] + MEETINGS, side="right")) - 1)
        end = max(end, done + 1)
        at = slice(bounds[done], bounds[end])
        many = meets[at]
        place = np.arange(many.sum()) + np.repeat(index.starts[term[at]] - np.cumsum(many) + many, many)
        scores = np.zeros((end - done) * index.n_items, np.int64)
        np.add.at(scores, np.repeat(row[at] - done, many) * index.n_items + index.items[place], np.repeat(points[at], many) * index.repeats[place])
        found = np.flatnonzero(scores)
        best.add(found % index.n_items, ids[done + found // index.n_items], scores[found])
        done = end


def search(docs: DataFrame, items: DataFrame, k: int, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters in whole texts, with A-Z lower-cased.  The weight of a term
    falls with the documents that hold it, and its part in a score levels off with repeats and falls with the document's
    length, as in BM25 with k1 = 0.8 and b = 0.75, in whole numbers.  A term that an item repeats counts each time.  Only scores
    above 0 rank, ties go to the smaller id.

    NULL texts have no terms.  A document with a NULL id counts in the statistics but is never returned; repeated documents rank
    each for itself.  Equal rows of ``items`` are one item; of different texts under one id each is ranked.  Other columns are
    ignored, and without documents or items the result is empty.
    """
    asked = items.select(F.col(item_id).alias("item"), F.col(text_col).alias("text")).filter("text <> ''").distinct()
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // ITEM_BYTES)
    folder = new_workspace(docs.sparkSession, "reverse-search")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = [_search(texts, asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n), k, f"{folder}/{n}") for n in range(passes)]
    return reduce(DataFrame.unionByName, parts).select(F.col("item").alias(item_id), "rank", F.col("id").alias(doc_id), "score")


def _search(docs: DataFrame, asked: DataFrame, k: int, folder: str) -> DataFrame:
    """The ranking for as many items as one index may hold."""
    spark = docs.sparkSession
    table = asked.toArrow().combine_chunks()
    index = build_index(table.column("text"))
    numbers = spark.createDataFrame(table.select(["item"]).append_column("number", pa.array(np.arange(len(table)))))
    if not len(index.terms):
        return numbers.filter("false").select("item", F.lit(1).alias("rank"), F.col("number").alias("id"), F.col("number").alias("score"))
    shared = spark.sparkContext.broadcast(index)
    docs.mapInArrow(_term_counts(shared), COUNTS).write.parquet(folder)
    counts = spark.read.parquet(folder)
    n_docs, n_terms = counts.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    weights = np.zeros(len(index.terms), np.int64)
    weights[holding["term"]] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding["count"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value.n_items, k)
        for batch in batches:
            score_documents(shared.value, weights, batch, n_docs, n_terms, best)
        yield pa.record_batch([best.item, best.id, best.score], names=["number", "id", "score"])

    found = counts.filter("id is not null and size(terms) > 0").mapInArrow(run, "number long, id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(numbers), "number").select("item", "rank", "id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)


BENCHMARK_MATCHES_SQL = r"""
WITH doc AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[0-9a-z\x{80}-\x{10FFFF}]+') AS terms FROM documents
), item AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term FROM benchmark
), size AS (
  SELECT count(*) FILTER (len(terms) > 0) AS n, sum(len(terms))::BIGINT AS l FROM doc
), tf AS (
  SELECT doc_id, term, count(*) AS tf, any_value(len) AS len
  FROM (SELECT doc_id, len(terms) AS len, unnest(terms) AS term FROM doc) GROUP BY doc_id, term
), weight AS (
  SELECT term, floor(1000 * ln((2 * any_value(n) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, size GROUP BY term
), scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * len * n) // l))))::BIGINT AS score
  FROM item JOIN tf USING (term) JOIN weight USING (term), size GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
