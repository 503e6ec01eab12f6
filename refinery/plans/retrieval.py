"""Retrieval for assistants: keyword and vector relevance combined by reciprocal ranks.

A document's score is ``1 / (60 + keyword rank) + 1 / (60 + vector rank)``.  One that stands beyond place ``2 k + 60`` in both rankings
can't reach the best k, so only the first places of each are gathered.  Their exact places in the other ranking are then
counted, block by block, without ever sorting a request's whole ranking.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators import topk
from refinery.plans import search
from refinery.runtime import new_workspace, ship_with_tasks
from refinery.sources.layers import write_table

ship_with_tasks(__name__)

# Damps the first places, so that both rankings matter.
DAMPING = 60
PAIR = ["request_id", "id"]


def _by_block(sides: tuple[DataFrame, DataFrame], score: topk.Score, found: Callable, value: str) -> DataFrame:
    """Applies ``found(ids, scores, request)`` to each request's scores over each block of documents; filtered ones are NaN.
    It gives ids and a value for each."""
    docs, requests = sides
    names = [*PAIR, value.split()[0]]

    def run(doc_pdf: pd.DataFrame, req_pdf: pd.DataFrame) -> pd.DataFrame:
        if not len(doc_pdf) or not len(req_pdf):
            return pd.DataFrame(columns=names)
        doc_pdf, ids = topk.in_id_order(doc_pdf)
        rows = []
        for request, scores in topk.score_rows(doc_pdf, req_pdf, score):
            some, values = found(ids, scores, request)
            rows.append((np.full(len(some), request.request_id), some, values))
        return pd.DataFrame(dict(zip(names, (np.concatenate(column) for column in zip(*rows)))))

    return docs.groupBy("block").cogroup(requests.groupBy("block")).applyInPandas(run, f"request_id long, id string, {value}")


def _nearest(ids: np.ndarray, scores: np.ndarray, request) -> tuple[np.ndarray, np.ndarray]:
    """The best of a block, and the documents that the request's keywords found."""
    wanted = np.array([] if request.wanted is None else list(request.wanted), dtype=str)
    places = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    chosen = np.union1d(topk.best(scores, int(request.k), 6), places[ids[places] == wanted])
    chosen = chosen[~np.isnan(scores[chosen])]
    return ids[chosen], scores[chosen]


def _better(ids: np.ndarray, scores: np.ndarray, request) -> tuple[np.ndarray, np.ndarray]:
    """For each marked document how many of a block stand before it."""
    scores, marks = np.round(scores, 6), np.round(np.array(request.mark_scores, dtype=float), 6)
    mark_ids = np.array(list(request.mark_ids), dtype=str)
    rising = np.sort(scores[~np.isnan(scores)])
    lower, upper = (np.searchsorted(rising, marks, side=side) for side in ("left", "right"))
    before, places = len(rising) - upper, np.searchsorted(ids, mark_ids)
    for tie in np.unique(marks[upper > lower]):
        tied = marks == tie
        before[tied] += np.searchsorted(np.flatnonzero(scores == tie), places[tied])
    return mark_ids, before


def _marks(scored: DataFrame) -> DataFrame:
    """Per request the documents whose places are wanted, with their scores."""
    return scored.groupBy("request_id").agg(F.collect_list(F.struct("id", "score")).alias("m")).select(
        "request_id", F.col("m.id").alias("mark_ids"), F.col("m.score").alias("mark_scores"))


def _places(counted: DataFrame, name: str) -> DataFrame:
    return counted.groupBy(*PAIR).agg((F.sum("better") + 1).cast("int").alias(name))


def retrieve(requests: DataFrame, docs: DataFrame, posting: DataFrame, vectors: DataFrame) -> DataFrame:
    """The k best documents per request with their text, their places in both rankings (NULL where a ranking lacks them) and
    the combined score.  Filters hold for both rankings; a request without known words or without a valid vector is
    answered by the other ranking alone."""
    folder = new_workspace(requests.sparkSession, "retrieval")
    asked = requests.withColumn("k", topk.effective_k()).filter("k > 0")
    reach = asked.withColumn("k", 2 * F.col("k").cast("bigint") + DAMPING)
    size = docs.count(), asked.count()

    index = search.asked_terms(asked, posting)
    texts, by_terms, relevance = search.keyword_sides(reach, docs, *index)
    by_words = write_table(topk.blocked_topk(*search.wide_grid(texts, by_terms, *size), relevance).select(
        *PAIR, F.col("rank").alias("first_keyword_rank")), f"{folder}/by_words")

    able = search._vector_requests(reach)
    wanted = by_words.groupBy("request_id").agg(F.collect_list("id").alias("wanted"))
    fields = search._doc_block_fields(search.document_vectors(docs, vectors), "embedding")
    near = write_table(_by_block(search.wide_grid(fields, able.join(wanted, "request_id", "left"), *size), search.cosines, _nearest,
                                 "score double"), f"{folder}/near")
    order = Window.partitionBy("request_id").orderBy(F.round("score", 6).desc(), "id")
    by_vectors = write_table(
        near.withColumn("first_vector_rank", F.row_number().over(order)).join(reach.select("request_id", "k"), "request_id")
        .filter("first_vector_rank <= k").select(*PAIR, "first_vector_rank"), f"{folder}/by_vectors")

    # Documents among the first of one ranking only: their places in the other one are counted.
    keyword_marks = _marks(search.pair_scores(by_vectors.join(by_words, PAIR, "left_anti").select(*PAIR), *index))
    vector_marks = _marks(near.join(by_words, PAIR, "left_semi").join(by_vectors, PAIR, "left_anti"))
    keyword_places = _by_block(search.wide_grid(texts, by_terms.join(keyword_marks, "request_id"), *size), relevance, _better, "better long")
    vector_places = _by_block(search.wide_grid(fields, able.join(vector_marks, "request_id"), *size), search.cosines, _better, "better long")

    def part(rank: str) -> F.Column:
        return F.coalesce(1 / (DAMPING + F.col(rank)), F.lit(0.0))

    fused = (by_words.join(by_vectors, PAIR, "full")
             .join(_places(keyword_places, "later_keyword_rank"), PAIR, "left").join(_places(vector_places, "later_vector_rank"), PAIR, "left")
             .withColumns({f"{kind}_rank": F.coalesce(f"first_{kind}_rank", f"later_{kind}_rank") for kind in ("keyword", "vector")})
             .withColumn("score", part("keyword_rank") + part("vector_rank")).join(asked.select("request_id", "k"), "request_id"))
    order = Window.partitionBy("request_id").orderBy(F.round("score", 15).desc(), "id")
    best = fused.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.col("k"))
    return best.join(docs.select("id", "content"), "id").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", "score", "keyword_rank", "vector_rank", "content")
