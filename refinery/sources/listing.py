"""List a bronze folder as the audit's file listing: name, size, modification time and the physical
schema read from each file's Parquet footer (NULL when the file is empty or not Parquet).

The folder is listed through Hadoop's FileSystem API (file metadata only, as Spark lists any scanned
folder; empty files included), and footers are read on the executors (``mapInPandas``), one small
read per file; no file data reaches the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery import schemas
from refinery.runtime import ship_with_tasks

ship_with_tasks(__name__)

_FOOTER_SCHEMA = "path string, columns array<struct<name string, type string>>, footer_rows bigint"


def _arrow_type_name(t) -> str:
    return str(t)


def _read_footer(path: str):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    if path.startswith("file:"):
        fs, inner = pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    elif "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
    else:
        fs, inner = pafs.LocalFileSystem(), path
    try:
        with fs.open_input_file(inner) as f:
            meta = pq.ParquetFile(f).metadata
            arrow = meta.schema.to_arrow_schema()
            cols = [{"name": fld.name, "type": _arrow_type_name(fld.type)} for fld in arrow]
            return cols, int(meta.num_rows)
    except Exception:  # empty, truncated or not Parquet: unreadable
        return None, None


def _footers(batches):
    for pdf in batches:
        out = [(p, *_read_footer(p)) for p in pdf["path"]]
        yield pd.DataFrame(out, columns=["path", "columns", "footer_rows"])


def list_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """One listing row per file in ``folder`` matching ``pattern``: ``file_name``, ``size_bytes``,
    ``modified_at`` and ``columns`` (footer schema in Arrow type names, NULL when unreadable)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + pattern)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(root) or []
    rows = [(st.getPath().toString(), int(st.getLen()), int(st.getModificationTime()))
            for st in found if st.isFile()]
    files = spark.createDataFrame(rows, "path string, size_bytes bigint, mtime_ms bigint").select(
        "path", "size_bytes", F.timestamp_millis("mtime_ms").alias("modified_at"))
    footers = files.select("path").mapInPandas(_footers, _FOOTER_SCHEMA)
    out = files.join(footers, "path", "left").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "size_bytes", "modified_at", "columns",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.BAR_FILES.fields])


# --- reading a bronze folder with mixed file schemas --------------------------------------------

_PRICE = ("open", "high", "low", "close", "dividends", "stock_splits")
_PROVIDER_NAMES = {"Date": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close",
                   "Volume": "volume", "Dividends": "dividends", "Stock Splits": "stock_splits"}


def _bronze_columns(present: set[str], file_col: F.Column) -> list[F.Column]:
    """Project one schema group's columns into the bronze layout (absent columns are NULL)."""
    out = []
    for f in schemas.BRONZE_BARS.fields:
        if f.name == "source_file":
            out.append(file_col.alias("source_file"))
            continue
        src = next((k for k, v in _PROVIDER_NAMES.items() if v == f.name and k in present), None)
        name = f.name if f.name in present else src
        value = F.col(f"`{name}`") if name else F.lit(None)
        if f.dataType == T.LongType():
            # Fractions round half to even; through a decimal, NaN and text become NULL instead of an error.
            value = F.bround(value.try_cast("decimal(38,6)"), 0)
        out.append(value.try_cast(f.dataType).alias(f.name))
    return out


def _spark_type(arrow_name: str):
    from pyspark.sql import types as T

    if arrow_name.startswith("timestamp[ns"):
        return T.LongType()  # Spark reads nanoseconds as plain numbers only
    if arrow_name.startswith("timestamp"):
        return T.TimestampType()  # naive values are read as UTC instants
    return {"double": T.DoubleType(), "float": T.FloatType(), "int64": T.LongType(), "int32": T.IntegerType(),
            "string": T.StringType(), "large_string": T.StringType(), "bool": T.BooleanType(),
            "date32[day]": T.DateType()}.get(arrow_name, T.StringType())


def _group_schema(cols: list[dict]):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(c["name"], _spark_type(c["type"])) for c in cols])


def read_bronze_folder(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Every readable bar file of ``folder`` in the bronze layout, repeats kept, whatever each file's
    physical types or date spelling.

    Files are grouped by footer schema; each group is one Spark Parquet scan through its own schema,
    projected and cast into the bronze layout, and the groups are unioned.  Values that don't fit the layout, such as
    text in a price column or a NaN volume, become NULL.  Nanosecond times are cut to microseconds.  Only file paths,
    grouped by schema, pass through the driver.
    """
    listing = list_files(spark, folder, pattern).filter(F.col("columns").isNotNull())
    # File paths by footer schema: metadata only, the same paths Spark's file index holds for a scan.
    groups: dict[str, list[str]] = {}
    for r in listing.select(F.to_json("columns").alias("sig"), "file_name").collect():
        groups.setdefault(r["sig"], []).append(folder.rstrip("/") + "/" + r["file_name"])
    parts = []
    import json

    for sig, paths in groups.items():
        cols = json.loads(sig)
        scan = spark.read.schema(_group_schema(cols)).parquet(*paths)
        scan = scan.withColumns({c["name"]: F.expr(f"timestamp_micros((`{c['name']}` - pmod(`{c['name']}`, 1000)) div 1000)")
                                 for c in cols if c["type"].startswith("timestamp[ns")})
        parts.append(scan.select(*_bronze_columns({c["name"] for c in cols},
                                                  F.element_at(F.split(F.input_file_name(), "/"), -1))))
    if not parts:
        return spark.createDataFrame([], schemas.BRONZE_BARS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
