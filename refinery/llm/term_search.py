"""Exact top-k search by inner product, one term at a time.

A vector is a sparse row of integer weights, and each of its places is a term.  A block of candidates is turned into postings
(for each term, the candidates that have it and their weights).  Each query scatters its weighted postings into a dense
array of scores, a partial selection keeps the best of the block, and the blocks' winners are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.runtime import ship_with_tasks

ship_with_tasks(__name__)

# The most rows, on average, of one block of candidates and of one block of queries.
CANDIDATES, QUERIES = 8192, 2048


def postings(vectors: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term the positions of the vectors that have it, and their weights there."""
    sizes = np.array([len(v) for v in vectors])
    weight = np.concatenate(vectors).astype(np.int64) if len(vectors) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(vectors)), sizes)
    term = np.arange(len(weight)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(term[weight != 0], kind="stable")
    owner, weight, term = (x[weight != 0][order] for x in (owner, weight, term))
    cuts = np.flatnonzero(np.diff(term)) + 1
    return {int(t[0]): (o, w) for t, o, w in zip(*(np.split(x, cuts) for x in (term, owner, weight))) if len(t)}


def best_of_block(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of one block for each query, ties to the smaller id."""
    ids, found = candidates["id"].to_numpy(np.int64), []
    index = postings(list(candidates["weights"])) if len(ids) else {}
    for query, weights in zip(queries["id"], queries["weights"]):
        scores = np.zeros(len(ids), dtype=np.int64)
        for term in np.flatnonzero(weights):
            if term in index:
                at, w = index[term]
                scores[at] += w * weights[term]
        other = np.flatnonzero(ids != query)
        if len(other) > k:
            least = np.partition(scores[other], len(other) - k)[len(other) - k]
            other = other[scores[other] >= least]
        other = other[np.lexsort((ids[other], -scores[other]))[:k]]
        found.append(pd.DataFrame({"query_id": query, "id": ids[other], "score": scores[other]}))
    empty = pd.DataFrame({c: pd.Series([], dtype="int64") for c in ("query_id", "id", "score")})
    return pd.concat([empty, *found], ignore_index=True)


def top_matches(vectors: DataFrame, is_query: str, k: int, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, the row itself left out.

    Components x count as ``floor(scale * x)``.  ``is_query`` is an SQL condition on ``vectors``.  Returns ``query_id``,
    ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id.  A row whose id or vector is NULL, or whose
    vector holds NULL or non-finite components, takes no part.  Vectors of different lengths meet in the terms they
    share.  Ids are unique.  With fewer than ``k`` other rows all are returned; an empty table gives none.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    rows = (vectors.filter(F.col(id_col).isNotNull() & x.isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("weights"),
                    F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = max(1, -(-n // CANDIDATES)), max(1, -(-asking // QUERIES))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Each block of candidates meets each block of queries in one group of bounded size.
    place = F.xxhash64("id")
    held = rows.select("id", "weights", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"))
    asked = rows.filter("asks").select("id", "weights", F.pmod(place, F.lit(groups)).cast("int").alias("group"), every(blocks).alias("block"))
    winners = held.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(
        lambda c, q: best_of_block(c, q, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return winners.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest rows by inner product for every fiftieth embedding."""
    found = top_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 50 = 0", 5, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
