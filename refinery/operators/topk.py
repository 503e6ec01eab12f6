"""Per-request top-k over a document set, without materialising (request, document) pairs.

Documents and requests are both assigned *block* keys; a request is replicated to every block it must
see.  ``cogroup(...).applyInPandas`` hands each block's documents and requests to one task, which
scores them as a dense NumPy matrix and keeps only the best ``k`` per request.  A final window over
at most ``blocks × k`` candidates per request picks the global top-k, ranked by the score rounded to
``digits`` decimals (descending) and then by document id.

Block keys decide the cost: a grid of document blocks × request blocks gives exact all-candidates
search with bounded task memory; a cluster id gives an inverted-file (approximate) search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.runtime import ship_with_tasks

# Result rows wanted when a request gives no k.
DEFAULT_K = 10
# Documents, or requests, that one scoring task holds on average at most.
MAX_BLOCK_ROWS = 50_000
# Requests that one task answers on average at most where every request keeps rows of every block.
MAX_BLOCK_REQUESTS = 10_000
# Scores that one task holds at a time.
MAX_SCORES = 5_000_000
# From a block's documents to a function that scores requests over them.
Score = Callable[[pd.DataFrame], Callable[[pd.DataFrame], np.ndarray]]

ship_with_tasks(__name__)

_EMPTY = pd.DataFrame({
    "request_id": pd.Series([], dtype="int64"),
    "id": pd.Series([], dtype="object"),
    "score": pd.Series([], dtype="float64"),
})


def effective_k(k_col: str = "k") -> F.Column:
    """k as asked; NULL means the default, and zero or less asks for nothing."""
    return F.coalesce(F.col(k_col), F.lit(DEFAULT_K))


def request_filters(docs: pd.DataFrame) -> Callable[[pd.DataFrame], np.ndarray]:
    """The optional filters over a block of documents, as a function from requests to an R × D boolean mask: category and
    patient equal, time within bounds.

    A NULL filter does not apply; a document without a time fails any time bound.
    """
    fields = []
    for name, column in (("filter_category", "clinical_category"), ("filter_patient_id", "patient_id")):
        codes, values = pd.factorize(docs[column])
        fields.append((name, codes, {value: code for code, value in enumerate(values)}))
    ts = docs["ts_micros"].to_numpy(dtype="float64")

    def passing(reqs: pd.DataFrame) -> np.ndarray:
        mask = np.ones((len(reqs), len(ts)), dtype=bool)
        for row, r in zip(mask, reqs.itertuples(index=False)):
            for name, codes, known in fields:
                if not pd.isna(getattr(r, name)):
                    row &= codes == known.get(getattr(r, name), -2)  # -1 stands for NULL
            if not pd.isna(r.from_micros):
                row &= ts >= r.from_micros
            if not pd.isna(r.to_micros):
                row &= ts <= r.to_micros
        return mask

    return passing


def in_id_order(docs: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """A block's documents in ascending order of id, and their ids."""
    docs = docs.sort_values("id", ignore_index=True)
    return docs, docs["id"].to_numpy(dtype=object).astype(str)


def score_rows(docs: pd.DataFrame, requests: pd.DataFrame, score: Score) -> Iterator[tuple]:
    """Each request with its scores over a block's documents.  Only ``MAX_SCORES`` scores are held at a time, however many
    requests the block has."""
    scores, step = score(docs), max(1, MAX_SCORES // len(docs))
    for start in range(0, len(requests), step):
        some = requests.iloc[start:start + step]
        yield from zip(some.itertuples(index=False), scores(some))


def best(scores: np.ndarray, k: int, digits: int | None) -> np.ndarray:
    """Places of the best k entries of a score row (NaN = not a candidate), by rounded score descending, then by place."""
    ok = np.flatnonzero(~np.isnan(scores))
    if k <= 0 or ok.size == 0:
        return ok[:0]
    s = scores[ok] if digits is None else np.round(scores[ok], digits)
    if ok.size > k:
        cut = np.partition(s, ok.size - k)[ok.size - k]
        above = np.flatnonzero(s > cut)
        keep = np.concatenate([above, np.flatnonzero(s == cut)[:k - above.size]])
        ok, s = ok[keep], s[keep]
    return ok[np.lexsort((ok, -s))]


def blocked_topk(
    docs: DataFrame,
    requests: DataFrame,
    score: Score,
    block: str = "block",
    digits: int | None = 6,
    parts: int = 1,
    request_parts: int = 1,
) -> DataFrame:
    """Top-k documents per request.  Each block's documents are cut into ``parts`` and its requests into ``request_parts``
    that are scored apart.

    ``docs`` needs ``block``, ``id`` and whatever ``score`` reads; ``requests`` needs ``block``,
    ``request_id``, ``k`` (already resolved) and its own fields.  ``score(docs_pdf)``
    returns a function that gives some requests' scores as an R × D float matrix with NaN for non-candidates.
    Returns ``(request_id, rank, id, score)``.
    """

    def per_block(doc_pdf: pd.DataFrame, req_pdf: pd.DataFrame) -> pd.DataFrame:
        if doc_pdf.empty or req_pdf.empty:
            return _EMPTY.copy()
        doc_pdf, _ = in_id_order(doc_pdf)
        found = []
        for request, scores in score_rows(doc_pdf, req_pdf, score):
            places = best(scores, int(request.k), digits)
            found.append((np.full(len(places), request.request_id), places, scores[places]))
        requests, places, scores = (np.concatenate(column) for column in zip(*found))
        return pd.DataFrame({"request_id": requests, "id": doc_pdf["id"].to_numpy()[places], "score": scores})

    cands = (
        docs.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        .withColumn("_requests", F.explode(F.sequence(F.lit(0), F.lit(request_parts - 1)))).groupBy(block, "_part", "_requests")
        .cogroup(requests.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                 .withColumn("_requests", F.pmod(F.xxhash64("request_id"), F.lit(request_parts)).cast("int"))
                 .groupBy(block, "_part", "_requests"))
        .applyInPandas(per_block, "request_id long, id string, score double")
    )
    rounded = F.col("score") if digits is None else F.round("score", digits)
    w = Window.partitionBy("request_id").orderBy(rounded.desc(), F.col("id").asc())
    ks = requests.select("request_id", "k").dropDuplicates(["request_id"])
    ranked = cands.withColumn("rank", F.row_number().over(w))
    return (
        ranked.join(ks, "request_id")
        .filter(F.col("rank") <= F.col("k"))
        .select("request_id", F.col("rank").cast("int").alias("rank"), "id", "score")
    )


def grid_blocks(n_docs: int, n_requests: int, max_cells: int = 20_000_000, max_rows: int = MAX_BLOCK_ROWS
                ) -> tuple[int, int]:
    """Numbers of document and request blocks for exact all-candidate scoring.

    One block scores at most ``max_cells`` (request, document) cells (20 million doubles, about
    160 MB, per task at the default).  Documents are copied once per request block and requests once
    per document block, and that copying is least with square blocks (about √cells of each); when one
    side is short it stays in a single block and only the other side is cut.
    """
    import math

    # Rows carry vectors, so neither side of a block may have too many, however short the other is.
    least_docs, least_requests = max(1, -(-n_docs // max_rows)), max(1, -(-n_requests // max_rows))
    side = math.isqrt(max_cells)
    if n_requests <= side:
        return max(least_docs, -(-n_docs * max(n_requests, 1) // max_cells)), least_requests
    if n_docs <= side:
        return least_docs, max(least_requests, -(-n_requests * max(n_docs, 1) // max_cells))
    return max(least_docs, -(-n_docs // side)), max(least_requests, -(-n_requests // side))


def wide_blocks(n_docs: int, n_requests: int) -> tuple[int, int]:
    """Numbers of document and request blocks with as few document blocks as memory allows, since every one of them gives
    rows for every request."""
    return max(1, -(-n_docs // MAX_BLOCK_ROWS)), max(1, -(-n_requests // MAX_BLOCK_REQUESTS))


def assign_grid(docs: DataFrame, requests: DataFrame, doc_blocks: int, request_blocks: int
                ) -> tuple[DataFrame, DataFrame]:
    """Grid block keys: a document goes to every request block of its document block; a request to
    every document block of its request block.  Each (request, document) pair meets in exactly one block."""
    db = F.pmod(F.xxhash64("id"), F.lit(doc_blocks))
    rb = F.pmod(F.xxhash64("request_id"), F.lit(request_blocks))
    d = docs.withColumn("_db", db).withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(request_blocks - 1))))
    r = requests.withColumn("_rb", rb).withColumn("_db", F.explode(F.sequence(F.lit(0), F.lit(doc_blocks - 1))))
    key = F.col("_db") * F.lit(request_blocks) + F.col("_rb")
    return d.withColumn("block", key).drop("_db", "_rb"), r.withColumn("block", key).drop("_db", "_rb")
