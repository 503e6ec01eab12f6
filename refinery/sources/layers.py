"""Writing and reading the layered tables (staging, silver, gold) as Parquet datasets.

A written table is read back from storage, which cuts the lineage: downstream models start from the
files instead of recomputing the chain, and a lost executor only reruns the stage that read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing a previous table by default) and return it read back.

    An unpartitioned write keeps the frame's own partitioning (no extra shuffle; adaptive execution
    already sizes post-shuffle partitions).  A partitioned write is rebalanced by the partition
    columns first, so each partition value is written by few tasks (few files) while adaptive
    execution splits a value that holds a large share of the rows; with ``mode="overwrite"`` only
    the partitions present in ``df`` are replaced.
    """
    spark = df.sparkSession
    if partition_by:
        writer = (df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
                  .option("partitionOverwriteMode", "dynamic"))
    else:
        writer = df.write.mode(mode)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark, path: str, schema=None) -> DataFrame:
    """Read a layered table, optionally through a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def register_table(spark, name: str, path: str, comment: str | None = None,
                   properties: dict[str, str] | None = None) -> None:
    """Register a written table in the session catalog as an external Parquet table at ``path``,
    replacing an earlier registration of the same name (its files are untouched), with an optional
    comment and table properties such as a quality tier.  A managed table of that name is left alone, as
    dropping it would remove its files."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; register under another name")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = f"CREATE TABLE {name} USING parquet LOCATION '{path}'"
    if comment:
        ddl += " COMMENT '" + comment.replace("'", "\\'") + "'"
    spark.sql(ddl)
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
