"""k-means on integer vectors through dictionaries of subvectors.

Vectors are cut into blocks of a few neighbouring components.  Each slice of rows keeps the distinct subvectors of every
block once, and a vector is the codes of its subvectors, which loses nothing.  A round then computes the distances from
centroids to distinct subvectors, and a vector's distance is the sum of those under its codes.  All of this is exact
integer arithmetic, so results don't depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.runtime import new_workspace, ship_with_tasks

ship_with_tasks(__name__)

# Components in one subvector, and rows worked on at once.
WIDTH, ROWS = 2, 4096
# Scaled components beyond this count as this, so that sums of squares stay within 64 bits.
LARGEST = 1 << 24


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct subvectors of each block in turn, how many each block has, and each vector's codes."""
    subvectors, codes = [], []
    for at in range(0, vectors.shape[1], WIDTH):
        part = np.zeros((len(vectors), WIDTH), np.int64)
        part[:, :vectors[:, at:at + WIDTH].shape[1]] = vectors[:, at:at + WIDTH]
        # One number stands for a subvector, which sorts faster than rows do.
        key = part[:, 0].copy()
        for column in part.T[1:]:
            values, place = np.unique(column, return_inverse=True)
            key = np.unique(key, return_inverse=True)[1] * len(values) + place
        _, first, code = np.unique(key, return_index=True, return_inverse=True)
        subvectors.append(part[first])
        codes.append(code)
    return np.concatenate(subvectors), np.array([len(s) for s in subvectors]), np.stack(codes, axis=1)


def nearest(subvectors: np.ndarray, sizes: np.ndarray, codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the first) and its squared distance."""
    total, start = np.zeros((len(codes), len(centroids)), np.int64), 0
    for block, size in enumerate(sizes):
        middle = np.zeros((len(centroids), WIDTH), np.int64)
        middle[:, :centroids[:, block * WIDTH:(block + 1) * WIDTH].shape[1]] = centroids[:, block * WIDTH:(block + 1) * WIDTH]
        distances = np.zeros((size, len(centroids)), np.int64)
        for column, centre in zip(subvectors[start:start + size].T, middle.T):
            distances += (column[:, None] - centre[None, :]) ** 2
        total += distances[codes[:, block]]
        start += size
    best = total.argmin(axis=1)
    return best, total[np.arange(len(total)), best]


def _encoded(dims: int):
    """Rows of ids and vectors to slices: ids as a list, and the dictionary and codes as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                vectors = part.column("weights").flatten().to_numpy().reshape(-1, dims)
                subvectors, sizes, codes = encode(vectors)
                ids = pa.ListArray.from_arrays([0, part.num_rows], part.column("id"))
                data = [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (subvectors, sizes, codes)]
                yield pa.record_batch([ids, *data], names=["ids", "subvectors", "sizes", "codes"])
    return run


def _read(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for i in range(batch.num_rows):
        subvectors, sizes, codes = (np.frombuffer(batch.column(c)[i].as_py(), np.int32).astype(np.int64) for c in ("subvectors", "sizes", "codes"))
        yield batch.column("ids")[i].values, subvectors.reshape(-1, WIDTH), sizes, codes.reshape(-1, len(sizes))


def _sums(shared, dims: int):
    """Per task, the number of vectors nearest to each centroid and the sums of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        members, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), dims), np.int64)
        for batch in batches:
            for _, subvectors, sizes, codes in _read(batch):
                best, _ = nearest(subvectors, sizes, codes, centroids)
                members += np.bincount(best, minlength=len(centroids))
                starts = np.cumsum(sizes) - sizes
                vectors = subvectors[codes + starts].reshape(len(codes), -1)[:, :dims]
                order = np.argsort(best, kind="stable")
                found, first = np.unique(best[order], return_index=True)
                sums[found] += np.add.reduceat(vectors[order], first, axis=0)
        cluster, place = np.indices(sums.shape)
        yield pa.record_batch([cluster.ravel().astype(np.int32), place.ravel().astype(np.int32), sums.ravel(), np.repeat(members, dims)],
                              names=["cluster", "place", "total", "members"])
    return run


def _assigned(shared):
    """Each id with its cluster and squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, subvectors, sizes, codes in _read(batch):
                best, distance = nearest(subvectors, sizes, codes, shared.value)
                yield pa.record_batch([ids, best.astype(np.int32), distance], names=["id", "cluster", "distance"])
    return run


def cluster(vectors: DataFrame, k: int, rounds: int, dims: int, id_col: str, vector_col: str, scale: int = 256, seed: int = 2
            ) -> tuple[DataFrame, np.ndarray]:
    """``cluster`` and squared ``distance`` of every vector, with the id, and the centroids as integer rows.

    Components x count as ``floor(scale * x)``.  The first centroids are the ``k`` vectors whose id has the smallest SHA-256
    after ``<seed>:``, in that order.  A round moves each centroid to the mean of its vectors, rounded down; one without
    vectors stays.  Equally near centroids go by number.

    Vectors that are NULL, don't have exactly ``dims`` components or hold NULL or non-finite ones take no part.  Rows with equal
    vectors are clustered alike, repeated ids row by row, and a vector with a NULL id never starts a cluster unless others
    are too few.  With fewer than ``k`` vectors there are as many centroids; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "clusters")
    x = F.col(vector_col)
    whole = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    scaled = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = vectors.filter(x.isNotNull() & (F.size(x) == dims) & whole).select(F.col(id_col).alias("id"), scaled.alias("weights"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_encoded(dims), f"ids array<{kind}>, subvectors binary, sizes binary, codes binary").write.parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.select("weights", mark.alias("mark")).orderBy(F.asc_nulls_last("mark"), "weights").limit(k).collect()
    centroids = np.array([r["weights"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        shared = spark.sparkContext.broadcast(centroids)
        sums = (slices.mapInArrow(_sums(shared, dims), "cluster int, place int, total long, members long").filter("members > 0")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).toPandas())
        centroids = centroids.copy()
        centroids[sums["cluster"], sums["place"]] = sums["total"] // sums["members"]
    found = slices.mapInArrow(_assigned(spark.sparkContext.broadcast(centroids)), f"id {kind}, cluster int, distance long")
    found.write.parquet(f"{folder}/clusters")
    return spark.read.parquet(f"{folder}/clusters").withColumnRenamed("id", id_col), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all embeddings, with the inertia of each and of all and a digest of its centroid."""
    found, centroids = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"), k=40, rounds=5, dims=64, id_col="vec_id", vector_col="embedding")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
