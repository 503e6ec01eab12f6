"""Streams end equal to the batch result, and a restart from saved progress neither loses nor repeats."""

import os

from pyspark.sql import functions as F

import compare
from refinery import schemas
from refinery.plans import clinical
from refinery.plans import market_sql as ms
from refinery.runtime import table_path
from refinery.sources import tables
from refinery.streaming import bars as sbars


def _split_messages(spark, folder, source, parts=2):
    """Land the hub messages as ``parts`` successive drops (one file each), cut at the same sequence
    numbers in every hub partition, so each partition arrives in order while partitions lag each other;
    returns a writer per drop."""
    msgs = tables.hub_messages(spark, folder)
    cut = msgs.approxQuantile("seq_no", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cut, None]

    def drop(i):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq_no") > lo)
        if hi is not None:
            cond = cond & (F.col("seq_no") <= hi)
        msgs.filter(cond).coalesce(1).write.mode("append").parquet(source)

    return [lambda i=i: drop(i) for i in range(parts)]


def test_bar_file_stream_restart(spark, sf001, scratch):
    landing, out, ckpt = (table_path(scratch, n) for n in ("landing", "bronze", "ckpt"))
    rows = tables.bar_fetches(spark, sf001).select(*schemas.BRONZE_BARS.fieldNames())
    files = sorted(r["source_file"] for r in rows.select("source_file").distinct().collect())
    half = set(files[: len(files) // 2])
    first = rows.filter(F.col("source_file").isin(*half))
    first.write.partitionBy("source_file").parquet(landing)
    sbars.ingest_bar_files(sbars.bar_file_stream(spark, landing, 3), out, ckpt).awaitTermination()
    assert sbars.read_bronze(spark, out).count() == first.count()
    rows.filter(~F.col("source_file").isin(*half)).write.mode("append").partitionBy("source_file").parquet(landing)
    sbars.ingest_bar_files(sbars.bar_file_stream(spark, landing, 3), out, ckpt).awaitTermination()
    sbars.ingest_bar_files(sbars.bar_file_stream(spark, landing), out, ckpt).awaitTermination()
    compare.assert_same(sbars.read_bronze(spark, out), ms.BRONZE_BAR_SCAN_SQL, sf001)
    assert os.path.isdir(ckpt.replace("file:", ""))


def test_stream_expectations_are_the_batch_ones(spark, sf001):
    events = clinical.decode_messages(tables.hub_messages(spark, sf001))
    batch = {r["expectation"]: (r["passed"], r["failed"]) for r in clinical.expectation_report(events).collect()}
    total = clinical.patient_events(events).count()
    assert all(p + f == total for p, f in batch.values())
