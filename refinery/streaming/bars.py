"""Incremental ingest of bronze bar files as they land, under the declared bronze schema.

The file source remembers which files it has taken in its checkpoint, and the Parquet file sink
commits each micro-batch once, so a query stopped after any batch and restarted takes every file
exactly once.  A landing folder laid out as ``source_file=<name>/`` fills ``source_file`` from the
path; otherwise the file's own name is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refinery import schemas


def bar_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                    partitioned_by_file: bool = True) -> DataFrame:
    """Bronze bar rows from files landing in ``landing``, read oldest file first."""
    schema = schemas.BRONZE_BARS if partitioned_by_file else schemas.MINUTE_BARS
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing)
    if not partitioned_by_file:
        rows = rows.withColumn("source_file", F.col("_metadata.file_name"))
    return rows.select(*schemas.BRONZE_BARS.fieldNames())


def ingest_bar_files(rows: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True
                     ) -> StreamingQuery:
    """Append the streamed bar rows to the bronze table; progress is kept in ``checkpoint``."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", bronze_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    return spark.read.schema(schemas.BRONZE_BARS).parquet(bronze_path).select(*schemas.BRONZE_BARS.fieldNames())
