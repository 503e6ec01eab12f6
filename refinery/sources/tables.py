"""Readers for the raw input tables, each through its declared schema.

Reading through a declared schema lets Spark prune columns and push filters into the Parquet scan, and
reads the naive fetch clock as a UTC instant without consulting the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery import schemas


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bar_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze daily bars, every fetch of every symbol, one row per bar per fetch file."""
    return _read(spark, folder, "bar_fetches", schemas.BRONZE_BARS)


def bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the bronze directory: file name, size, modification time and footer schema."""
    return _read(spark, folder, "bar_files", schemas.BAR_FILES)


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze one-minute bars."""
    return _read(spark, folder, "minute_bars", schemas.MINUTE_BARS)


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols the ingest job is asked to fetch."""
    return _read(spark, folder, "watchlist", schemas.WATCHLIST)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores (one large row group)
    over all cores before CPU-heavy decoding.  Scans that already have enough splits are unchanged,
    so at scale this adds no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def hub_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical messages as captured from the message hub (spread for decoding, see :func:`spread`)."""
    return spread(_read(spark, folder, "hub_messages", schemas.HUB_MESSAGES))


def note_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Caller-supplied embeddings of patient note documents."""
    return _read(spark, folder, "note_vectors", schemas.NOTE_VECTORS)


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Queries against the note index."""
    return _read(spark, folder, "search_requests", schemas.SEARCH_REQUESTS)


def provider_responses(spark: SparkSession, folder: str) -> DataFrame:
    """What the price provider answered to each request."""
    return _read(spark, folder, "provider_responses", schemas.PROVIDER_RESPONSES)


def provider_entitlements(spark: SparkSession, folder: str) -> DataFrame:
    """Which care provider may see which patient."""
    return _read(spark, folder, "provider_entitlements", "provider string, patient_id string")


def erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Patients who asked for their data to be erased, as written on the request."""
    return _read(spark, folder, "erasure_requests", "patient_id string, requested_at timestamp")
