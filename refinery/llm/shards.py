"""Shards of nearly equal bytes, tokens and rows by vector bin packing.

Equal texts form a group, and a group stays in one shard.  Groups are hashed into a fixed number of cells,
whose weights (bytes, tokens, rows) are small enough to pack on the driver however large the table is: each
cell, heaviest first, goes to the shard where the dot product of its weights with what the shard can still
take is highest.  A group that outweighs a cell is placed by itself, and split only if it would take half a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.textcols import word_count
from refinery.runtime import new_workspace

# Cells per shard; a shard's weight comes out equal to within a small part of a cell.
CELLS = 1024


def pack(weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``weights`` (one column for each quantity to balance)."""
    total = weights.sum(axis=0)
    share = weights / np.where(total > 0, total, 1)
    room = np.full((shards, weights.shape[1]), 1 / shards)
    out = np.zeros(len(weights), dtype=int)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        out[i] = best = int(np.argmax(room @ share[i]))
        room[best] -= share[i]
    return out


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's shard (0 to ``shards - 1``) and its slot in the shard, gapless from 0.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``tokens`` (words), ``text_crc32``, ``shard`` and
    ``slot``.  A NULL text weighs as an empty one and is grouped with it; NULL ids are placed like others.
    Copies of a text share a shard unless they hold over half of what a shard takes of a quantity; such a group
    is split by id.  Reruns give the same result.  Other columns are ignored; an empty table stays empty.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), word_count(text).alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
    ).write.parquet(f"{folder}/weights")
    rows = spark.read.parquet(f"{folder}/weights")
    amounts = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*amounts).first()
    share = F.greatest(*(F.col(c) / F.lit(max(1, total[c] or 0)) for c in ("size", "tokens", "rows")))
    # At most 3 * CELLS groups can hold more than 1 / CELLS of one of three totals, so this side is small.
    heavy = (rows.groupBy("key", "text_crc32").agg(*amounts).filter((F.col("rows") > 1) & (share > 1 / CELLS))
             .select("key", "text_crc32", F.when(share > 0.5 / shards, F.ceil(share * 4 * CELLS)).otherwise(1).alias("parts")))
    part = F.pmod(F.xxhash64("id", "key"), F.col("parts"))
    cells = (rows.join(F.broadcast(heavy), ["key", "text_crc32"], "left")
             .withColumn("cell", F.struct(F.when(F.col("parts").isNull(), F.pmod("key", F.lit(CELLS * shards)))
                                          .otherwise(F.col("key")).alias("key"), F.coalesce(part, F.lit(-1)).alias("part"))))
    found = cells.groupBy("cell").agg(*amounts).orderBy("cell").collect()
    places = []
    if found:
        filled = [0] * shards
        where = pack(np.array([[r["size"], r["tokens"], r["rows"]] for r in found], dtype=float), shards)
        for r, shard in zip(found, where.tolist()):
            places.append((r["cell"], shard, filled[shard]))
            filled[shard] += r["rows"]
    plan = spark.createDataFrame(places, "cell struct<key: bigint, part: bigint>, shard int, first long")
    within = F.row_number().over(Window.partitionBy("cell").orderBy("id", "key"))
    return (cells.withColumn("n", within).join(F.broadcast(plan), "cell")
            .select(F.col("id").alias(id_col), "size", "tokens", "text_crc32", "shard", (F.col("first") + F.col("n") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")
