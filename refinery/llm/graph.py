"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.runtime import new_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: columns ``id`` and ``component``.

    ``edges`` has ``a`` and ``b`` (bigint), in any direction; repeats and self-loops are harmless.  Nodes
    that are in no edge to another node are absent, and so is a component's smallest node itself.

    Alternates two rewirings: each node passes its larger neighbours, then its smaller ones, to the
    smallest node that it sees.  Paths halve in length with each round until every component is a star.
    Each round is written to the shared folder, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = new_workspace(spark, "components")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    now = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .distinct(), "start")
    before, turn = None, 0
    state = mark(now)
    while state != before:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                                 F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                                               .alias("e")).select("e.*").filter("u <> v").distinct())
        now = saved(small, f"round-{turn}")
        before, state, turn = state, mark(now), turn + 1
    return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
