"""Search over clinical summary documents: documents, keyword postings, BM25, vectors, filters, facets.

Documents are one per patient (from the latest gold risk row).  Keyword and vector search score
blocks of documents against the requests that need them (:mod:`refinery.operators.topk`), keeping only the
best k per block; newest-first search works on documents grouped by day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.text import fixed6, tokens
from refinery.functions.timeconv import utc_date
from refinery.operators import topk
from refinery.operators.latest import latest_per_key
from refinery.operators.sizing import broadcast_if_small
from refinery.runtime import ship_with_tasks

DOCUMENT_TYPE = "clinical_summary"
SOURCE_TABLE = "gold_patient_risk_metrics"
VECTOR_DIM = 32
# Document time where the gold table has no observation times at all.
NO_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# BM25 parameters (term-frequency saturation and length normalisation).
BM25_K1, BM25_B = 1.2, 0.75

ship_with_tasks(__name__)


def documents(risk_latest: DataFrame) -> DataFrame:
    """One summary document per gold risk row, with a stable id ``note_<patient_id>``.

    Gold columns may be absent: the text then says ``unknown`` or ``N/A``, and the fields take fixed
    defaults.  A NULL in a column that is there stays NULL in its field.
    """
    def gold(name: str, default: F.Column) -> F.Column:
        return F.col(name) if name in risk_latest.columns else default

    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    content = F.concat(
        F.lit("Patient "), F.coalesce(gold("patient_id", no_text), F.lit("unknown")),
        F.lit(": Risk level "), F.coalesce(gold("risk_stratification", no_text), F.lit("unknown")),
        F.lit(". Average observation value: "), fixed6(gold("avg_observation_value", no_number)),
        F.lit(". Age: "), fixed6(gold("age", no_number)),
        F.lit(", Gender: "), F.coalesce(gold("gender", no_text), F.lit("N/A")),
    )
    patient_id = gold("patient_id", F.lit(""))
    return risk_latest.select(
        F.concat(F.lit("note_"), patient_id).alias("id"),
        content.alias("content"),
        patient_id.alias("patient_id"),
        F.lit(DOCUMENT_TYPE).alias("document_type"),
        gold("risk_stratification", F.lit("unknown")).alias("clinical_category"),
        gold("last_observation_time", F.lit(NO_TIME)).alias("timestamp"),
        F.lit(SOURCE_TABLE).alias("source_table"),
    )


def postings(docs: DataFrame) -> DataFrame:
    """Per (term, document): the term frequency and the document's token count.

    The length travels with each exploded token, so one grouped count (combined map-side, where all
    of a document's tokens already sit together) gives both, without a join back to the documents."""
    tok = docs.select("id", tokens(F.col("content")).alias("toks"))
    exploded = tok.select("id", F.size("toks").cast("bigint").alias("doc_length"), F.explode("toks").alias("term"))
    return exploded.groupBy("term", "id", "doc_length").agg(F.count(F.lit(1)).alias("tf")).select(
        "term", "id", "tf", "doc_length"
    )


def facets(docs: DataFrame) -> DataFrame:
    """Document counts per value of each facetable field (document type, clinical category)."""
    long = docs.select(
        F.explode(F.array(
            F.struct(F.lit("document_type").alias("facet"), F.col("document_type").alias("value")),
            F.struct(F.lit("clinical_category").alias("facet"), F.col("clinical_category").alias("value")),
        )).alias("f")
    ).select("f.*")
    return long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("documents"))


def request_facets(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Per request, the number of documents passing its filters for each value of the facetable fields.

    Documents are first counted per type, category and UTC day.  Days wholly inside a request's bounds are taken from these
    counts; single documents are looked at only on the days that a bound cuts, and for requests that name a patient.
    """
    reqs = _request_filters(requests).drop("k")
    fields = docs.select("document_type", "clinical_category", "patient_id", "timestamp", utc_date("timestamp").alias("day"))
    by_patient = fields.join(reqs.withColumnRenamed("filter_patient_id", "patient_id"), "patient_id").withColumn(
        "filter_patient_id", F.col("patient_id")).filter(_passes_filters())
    rest = reqs.filter("filter_patient_id is null").withColumns({"_from": utc_date("time_from"), "_to": utc_date("time_to")})
    cut = rest.withColumn("day", F.explode(F.array_compact(F.array_distinct(F.array("_from", "_to")))))
    on_cut_days = fields.join(cut, "day").filter(_passes_filters())

    # One row per type, category and calendar day; each counts for its own category and for requests without one.
    sizes = fields.groupBy("document_type", "clinical_category", "day").agg(F.count(F.lit(1)).alias("documents")).withColumn(
        "asked", F.explode(F.array(F.struct(F.lit(True).alias("any"), F.lit("").alias("category")),
                                   F.struct(F.lit(False).alias("any"), F.col("clinical_category").alias("category")))))
    wanted = rest.withColumn("asked", F.struct(F.col("filter_category").isNull().alias("any"), F.coalesce("filter_category", F.lit("")).alias("category")))
    inside = F.when(F.col("day").isNull(), F.col("_from").isNull() & F.col("_to").isNull()).otherwise(
        (F.col("_from").isNull() | (F.col("day") > F.col("_from"))) & (F.col("_to").isNull() | (F.col("day") < F.col("_to"))))
    on_whole_days = wanted.join(broadcast_if_small(sizes), "asked").filter(inside)

    one, columns = F.lit(1).cast("bigint").alias("documents"), ["request_id", "document_type", "clinical_category"]
    counts = by_patient.select(*columns, one).unionByName(on_cut_days.select(*columns, one)).unionByName(on_whole_days.select(*columns, "documents"))
    facet = F.explode(F.array(*(F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in columns[1:])))
    return (counts.groupBy(*columns).agg(F.sum("documents").alias("documents")).select("request_id", "documents", facet.alias("f"))
            .groupBy("request_id", "f.facet", "f.value").agg(F.sum("documents").alias("documents")))


def _request_filters(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "filter_category", "filter_patient_id", "time_from", "time_to",
        topk.effective_k().alias("k"),
    )


def _passes_filters(doc_prefix: str = "") -> F.Column:
    ts = F.col(f"{doc_prefix}timestamp")
    cat_ok = F.col("filter_category").isNull() | (F.col("clinical_category") == F.col("filter_category"))
    pid_ok = F.col("filter_patient_id").isNull() | (F.col("patient_id") == F.col("filter_patient_id"))
    from_ok = F.col("time_from").isNull() | (ts >= F.col("time_from"))
    to_ok = F.col("time_to").isNull() | (ts <= F.col("time_to"))
    return F.coalesce(cat_ok & pid_ok & from_ok & to_ok, F.lit(False))


def keyword_search(requests: DataFrame, docs: DataFrame, posting: DataFrame) -> DataFrame:
    """BM25 top-k per request over documents passing the request's filters."""
    fields, asked, relevance = keyword_sides(requests, docs, *asked_terms(requests, posting))
    return topk.blocked_topk(*wide_grid(fields, asked, docs.count(), requests.count()), relevance, digits=6)


def asked_terms(requests: DataFrame, posting: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """The distinct terms of each request with their idf, the postings of these terms, and the mean document length.

    idf = ln(1 + (N - df + 0.5) / (df + 0.5)) with N, df and the mean length over the whole index.
    """
    # Index size and mean document length: two numbers, used as literals.
    stats = posting.groupBy("id").agg(F.first("doc_length").alias("dl")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl")
    ).first()
    n_docs = F.lit(float(stats["n_docs"] or 0))
    asked = requests.select("request_id", F.explode(F.array_distinct(tokens(F.col("query_text")))).alias("term"))
    # Only postings of terms that someone asks for take part; the asked terms are few next to them and are
    # broadcast (measured), so the postings of a common term are never gathered on one task.
    wanted = posting.join(broadcast_if_small(asked.select("term").distinct()), "term", "left_semi")
    df_ = wanted.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return asked.join(df_, "term").select("request_id", "term", idf.alias("idf")), wanted, float(stats["avgdl"] or 1.0)


def bm25(idf, tf, doc_length, mean_length: float):
    """One term's part of a BM25 score, for columns and for arrays."""
    return idf * tf * (BM25_K1 + 1) / (tf + BM25_K1 * (1 - BM25_B + BM25_B * doc_length / mean_length))


def pair_scores(pairs: DataFrame, terms: DataFrame, wanted: DataFrame, mean_length: float) -> DataFrame:
    """The BM25 scores of single (request, document) pairs, added up in the order of their terms as whole blocks are."""
    part = bm25(F.col("idf"), F.col("tf"), F.col("doc_length"), mean_length)
    parts = pairs.join(wanted, "id").join(terms, ["request_id", "term"]).groupBy("request_id", "id").agg(
        F.sort_array(F.collect_list(F.struct("term", part.alias("part")))).alias("p"))
    return parts.select("request_id", "id", F.aggregate("p.part", F.lit(0.0), lambda total, x: total + x).alias("score"))


def keyword_sides(requests: DataFrame, docs: DataFrame, terms: DataFrame, wanted: DataFrame, mean_length: float
                  ) -> tuple[DataFrame, DataFrame, topk.Score]:
    """Documents with the asked terms they hold, requests with their terms, and the function that scores blocks of them.

    A common term links most requests to most documents.  These pairs are scored inside the tasks and never written.
    """
    held = wanted.groupBy("id", "doc_length").agg(F.sort_array(F.collect_list(F.concat_ws(" ", "term", "tf"))).alias("held"))
    fields = _doc_block_fields(docs).join(held.select("id", F.concat_ws(" ", "doc_length", "held").alias("words")), "id")
    weighted = terms.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("term", "idf"))).alias("t"))
    asked = _request_block_fields(requests.drop("query_vector")).join(
        weighted.select("request_id", F.col("t.term").alias("terms"), F.col("t.idf").alias("idfs")), "request_id")
    return fields, asked, _relevance(mean_length)


def _relevance(mean_length: float) -> topk.Score:
    """BM25 scores.  Documents of one length that hold the same asked terms equally often are scored once."""

    def of_block(docs: pd.DataFrame):
        alike, kinds = pd.factorize(docs["words"])
        passing, postings_ = topk.request_filters(docs), {}
        for kind, words in enumerate(kinds):
            length, *held = words.split(" ")
            for term, tf in zip(held[::2], held[1::2]):
                postings_.setdefault(term, []).append((kind, int(tf), int(length)))
        postings_ = {term: np.array(rows).T for term, rows in postings_.items()}

        def scores(requests: pd.DataFrame) -> np.ndarray:
            by_kind = np.zeros((len(requests), len(kinds)))
            for row, request in zip(by_kind, requests.itertuples(index=False)):
                for term, idf in zip(request.terms, request.idfs):
                    if term in postings_:
                        kind, tf, length = postings_[term]
                        row[kind] += bm25(idf, tf, length, mean_length)
            by_kind[by_kind == 0] = np.nan  # no term in common
            return np.where(passing(requests), np.take(by_kind, alike, axis=1), np.nan)

        return scores

    return of_block


# --- block-scored search ------------------------------------------------------------------------


def _doc_block_fields(docs: DataFrame, *extra: str) -> DataFrame:
    return docs.select(
        "id", "clinical_category", "patient_id",
        F.unix_micros("timestamp").cast("double").alias("ts_micros"), *extra,
    )


def _request_block_fields(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", topk.effective_k().alias("k"), "filter_category", "filter_patient_id",
        F.unix_micros("time_from").cast("double").alias("from_micros"),
        F.unix_micros("time_to").cast("double").alias("to_micros"),
        *[c for c in ("query_vector",) if c in requests.columns],
    )


def _grid(spark_docs: DataFrame, reqs: DataFrame, max_cells: int = 20_000_000) -> tuple[DataFrame, DataFrame]:
    n_docs, n_reqs = spark_docs.count(), reqs.count()
    db, rb = topk.grid_blocks(n_docs, n_reqs, max_cells)
    return topk.assign_grid(spark_docs, reqs, db, rb)


def wide_grid(docs: DataFrame, reqs: DataFrame, n_docs: int, n_requests: int) -> tuple[DataFrame, DataFrame]:
    return topk.assign_grid(docs, reqs, *topk.wide_blocks(n_docs, n_requests))


def filter_sort(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Per request, the newest k documents passing its filters (NULL times last, then id).

    Documents are grouped by category and UTC day.  A day that lies wholly inside a request's bounds can
    only contribute its newest few documents, so those are ranked once for all requests; every document is
    looked at only on the days that a bound cuts, and for requests that name a patient.  Of the whole days
    a request needs just the newest ones that together hold k documents.
    """
    reqs = _request_filters(requests).filter("k > 0")
    max_k = int(reqs.agg(F.max("k")).first()[0] or 0)
    fields = docs.select("id", "clinical_category", "patient_id", "timestamp")
    by_patient = fields.join(reqs.withColumnRenamed("filter_patient_id", "patient_id"), "patient_id").withColumn(
        "filter_patient_id", F.col("patient_id")).filter(_passes_filters())

    # Each document counts for its own category and for requests without one.
    day = utc_date("timestamp")
    groups = F.array(F.struct(F.lit(True).alias("any"), F.lit("").alias("category")),
                     F.struct(F.lit(False).alias("any"), F.col("clinical_category").alias("category")))
    filed = fields.withColumn("g", F.explode(groups)).select("*", "g.*", day.alias("day")).drop("g")
    newest = [F.col("timestamp").desc_nulls_last(), F.col("id").asc()]
    per_day = Window.partitionBy("any", "category", "day").orderBy(*newest)
    heads = filed.withColumn("_n", F.row_number().over(per_day)).filter(F.col("_n") <= max_k).drop("_n")
    sizes = filed.groupBy("any", "category", "day").agg(F.count(F.lit(1)).alias("_size"))

    rest = reqs.filter("filter_patient_id is null").withColumns({
        "any": F.col("filter_category").isNull(), "category": F.coalesce("filter_category", F.lit("")),
        "_from": utc_date("time_from"), "_to": utc_date("time_to")})
    cut = rest.withColumn("day", F.explode(F.array_compact(F.array_distinct(F.array("_from", "_to")))))
    on_cut_days = filed.join(cut, ["any", "category", "day"]).filter(_passes_filters())

    unbounded = F.col("_from").isNull() & F.col("_to").isNull()
    inside = (F.col("_from").isNull() | (F.col("day") > F.col("_from"))) & (
        F.col("_to").isNull() | (F.col("day") < F.col("_to")))
    newer = Window.partitionBy("request_id").orderBy(F.col("day").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = (
        rest.join(broadcast_if_small(sizes), ["any", "category"])  # one row per category and calendar day
        .filter(F.when(F.col("day").isNull(), unbounded).otherwise(inside))
        .withColumn("_newer", F.coalesce(F.sum("_size").over(newer), F.lit(0))).filter("_newer < k")
    )
    same_day = (heads["any"] == whole["any"]) & (heads["category"] == whole["category"]) & heads["day"].eqNullSafe(whole["day"])
    on_whole_days = heads.join(whole.select("request_id", "k", "any", "category", "day"), same_day)

    cols = ["request_id", "k", "id", "timestamp"]
    cands = by_patient.select(*cols).unionByName(on_cut_days.select(*cols)).unionByName(on_whole_days.select(*cols))
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*newest)))
    return ranked.filter((F.col("rank") <= max_k) & (F.col("rank") <= F.col("k"))).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", "timestamp")


def valid_vector(v) -> F.Column:
    """A vector of exactly 32 non-NULL, non-NaN values with a nonzero length."""
    c = F.col(v) if isinstance(v, str) else v
    return (
        (F.size(c) == VECTOR_DIM)
        & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x))
        & F.exists(c, lambda x: x != 0)
    )


def document_vectors(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each document's vector: its patient's valid embedding with the latest time, ties to the greatest
    model version.  Documents without one are left out."""
    ok = vectors.filter(F.coalesce(valid_vector("embedding"), F.lit(False)))
    latest = latest_per_key(ok, ["patient_id"], ["embedded_at", "model_version"], ["embedding"])
    return docs.join(latest.select("patient_id", "embedding"), "patient_id")


def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype="float64") for v in col]) if len(col) else np.zeros((0, VECTOR_DIM))


def _unit(col: pd.Series) -> np.ndarray:
    vectors = _stack(col)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines(docs: pd.DataFrame):
    """Cosine scores over a block's documents, NaN for those that a request filters out."""
    passing, vectors = topk.request_filters(docs), _unit(docs["embedding"])
    return lambda requests: np.where(passing(requests), _unit(requests["query_vector"]) @ vectors.T, np.nan)


def _vector_requests(requests: DataFrame) -> DataFrame:
    return _request_block_fields(requests.filter(F.coalesce(valid_vector("query_vector"), F.lit(False))))


def vector_search(requests: DataFrame, docs: DataFrame, vectors: DataFrame, max_cells: int = 20_000_000
                  ) -> DataFrame:
    """Exact cosine top-k per request over filtered documents that have a valid vector."""
    dv = document_vectors(docs, vectors)
    d, r = _grid(_doc_block_fields(dv, "embedding"), _vector_requests(requests), max_cells)
    return topk.blocked_topk(d, r, cosines, digits=6)


def vector_search_approx(requests: DataFrame, docs: DataFrame, vectors: DataFrame, clusters: int = 16,
                         probes: int = 3, seed: int = 7) -> DataFrame:
    """Cluster-pruned cosine search: documents are clustered (k-means on unit vectors) and each cluster
    keeps its angular radius.  Round one scores, per request, the ``probes`` clusters with the highest
    cosine upper bound; round two scores only the clusters whose bound can still beat the request's
    k-th score.  Clusters that cannot matter are never touched, and the answer is the exact top-k.
    A large cluster, and many requests for one, are scored in parts of bounded size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    dv = document_vectors(docs, vectors)
    feats = _doc_block_fields(dv, "embedding").withColumn(
        "features", array_to_vector(F.transform("embedding", lambda x: x.cast("double"))))
    # Cluster quality only changes how much is pruned, never the answer: a short random-start fit.
    model = KMeans(k=clusters, seed=seed, distanceMeasure="cosine", maxIter=10, initMode="random").fit(
        feats.select("features"))
    centers = [[float(x) for x in c / np.linalg.norm(c)] for c in model.clusterCenters()]
    cmat = F.array(*[F.array(*[F.lit(x) for x in row]) for row in centers])

    def unit_dot(vec_col):
        norm = F.sqrt(F.aggregate(vec_col, F.lit(0.0), lambda acc, x: acc + x * x))
        return F.transform(cmat, lambda c: F.aggregate(F.zip_with(c, vec_col, lambda a, b: a * b),
                                                        F.lit(0.0), lambda acc, x: acc + x) / norm)

    docs_b = model.transform(feats).withColumnRenamed("prediction", "block").drop("features")
    # Angular radius of each cluster: the widest angle between a member and its centre.
    radius = (docs_b.select("block", F.element_at(unit_dot(F.col("embedding")), F.col("block") + 1).alias("cos"))
              .groupBy("block").agg(F.min("cos").alias("cos"), F.count("*").alias("members")).collect())
    theta = {r["block"]: float(np.arccos(np.clip(r["cos"], -1.0, 1.0))) for r in radius}
    parts = max([1, *(-(-r["members"] // topk.MAX_BLOCK_ROWS) for r in radius)])
    thetas = F.array(*[F.lit(theta.get(i, np.pi)) for i in range(len(centers))])

    reqs = _vector_requests(requests)
    request_parts = topk.wide_blocks(0, reqs.count())[1]
    bound = F.transform(unit_dot(F.col("query_vector")), lambda s, i: F.struct(
        F.cos(F.greatest(F.acos(F.least(F.greatest(s, F.lit(-1.0)), F.lit(1.0))) - F.element_at(thetas, i + 1),
                         F.lit(0.0))).alias("ub"), i.alias("c")))
    ranked = reqs.withColumn("_bounds", F.sort_array(F.transform(bound, lambda b: F.struct(
        (-b["ub"]).alias("neg"), b["c"].alias("c"), b["ub"].alias("ub"))))).persist()
    first = ranked.withColumn("block", F.explode(F.transform(F.slice("_bounds", 1, probes), lambda b: b["c"])))
    round1 = topk.blocked_topk(docs_b, first.drop("_bounds"), cosines, digits=6, parts=parts, request_parts=request_parts).persist()
    kth = round1.groupBy("request_id").agg(F.count(F.lit(1)).alias("_got"), F.min("score").alias("_kth"))
    rest = (
        ranked.join(kth, "request_id", "left")
        .withColumn("_kth", F.when(F.col("_got") >= F.col("k"), F.col("_kth")).otherwise(F.lit(-2.0)))
        .withColumn("_more", F.filter(F.slice("_bounds", probes + 1, len(centers)),
                                      lambda b: b["ub"] >= F.col("_kth") - F.lit(1e-9)))
        .filter(F.size("_more") > 0)
        .withColumn("block", F.explode(F.transform("_more", lambda b: b["c"])))
        .drop("_bounds", "_more", "_got", "_kth")
    )
    round2 = topk.blocked_topk(docs_b, rest, cosines, digits=6, parts=parts, request_parts=request_parts)
    both = round1.unionByName(round2).join(ranked.select("request_id", "k"), "request_id")
    w = Window.partitionBy("request_id").orderBy(F.round("score", 6).desc(), F.col("id").asc())
    return (both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("k"))
            .select("request_id", F.col("rank").cast("int").alias("rank"), "id", "score"))
