"""Market jobs over a folder of raw tables: each reads its inputs, runs the models, writes the tables
its step owns into a run workspace, and returns a DataFrame of the result.

``folder`` holds the raw tables (``bar_fetches``, ``bar_files``, ``minute_bars``, ``watchlist``);
``workspace`` is where tables are written (a fresh folder under ``spark.checkpoint.dir`` by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery import schemas
from refinery.operators import audit
from refinery.operators.latest import latest_per_key
from refinery.plans import market
from refinery.runtime import new_workspace, table_path
from refinery.sources import tables
from refinery.sources.layers import write_table


def _ws(spark: SparkSession, workspace: str | None, name: str) -> str:
    return workspace or new_workspace(spark, name)


# --- models -------------------------------------------------------------------------------------


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze bar row of a listed file, in the declared bronze layout (repeats kept, values as
    stored); rows of files missing from the listing are left out."""
    listed = tables.bar_files(spark, folder).select(F.col("file_name").alias("source_file"))
    return tables.bar_fetches(spark, folder).join(listed, "source_file", "left_semi").select(
        *schemas.BRONZE_BARS.fieldNames()
    )


def staged_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Staged bars over every bronze row (a lazy view; nothing is written)."""
    return market.stage_bars(tables.bar_fetches(spark, folder))


def latest_fetch_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The latest staged fetch per symbol and trading day, before business rules."""
    return market.latest_fetch(staged_bars(spark, folder))


def build_silver(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Write the silver bar table (replacing any previous one) and return it read back."""
    ws = _ws(spark, workspace, "market")
    silver = market.silver_bars(staged_bars(spark, folder))
    return write_table(silver, table_path(ws, "silver_stock_data"))


def build_daily_metrics(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Write silver, then the gold daily metrics table over it; return the metrics read back."""
    ws = _ws(spark, workspace, "market")
    silver = build_silver(spark, folder, ws)
    return write_table(market.daily_metrics(silver), table_path(ws, "gold_daily_metrics"))


def build_symbol_summary(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Write silver, then the gold symbol summary; return it read back, ordered by symbol."""
    ws = _ws(spark, workspace, "market")
    silver = build_silver(spark, folder, ws)
    out = write_table(market.symbol_summary(silver), table_path(ws, "gold_symbol_summary"))
    return out.orderBy("symbol")


def silver_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bars without writing (for read-only reports over silver)."""
    return market.silver_bars(staged_bars(spark, folder))


def null_assertion(spark: SparkSession, folder: str) -> DataFrame:
    return market.null_violations(silver_frame(spark, folder))


def rule_assertion(spark: SparkSession, folder: str) -> DataFrame:
    return market.rule_violations(silver_frame(spark, folder))


def freshness(spark: SparkSession, folder: str, as_of=None, limit_days: int = 7) -> DataFrame:
    return market.stale_symbols(silver_frame(spark, folder), as_of, limit_days)


def bar_preview(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return market.preview(silver_frame(spark, folder), n)


def period_bars(spark: SparkSession, folder: str, period: str = "1mo", as_of=None) -> DataFrame:
    """Silver bars of a look-back period.  Bronze rows are first narrowed on the raw bar time (a range
    the Parquet scan can use to skip row groups, one day wider on each side for the exchange's zone);
    a trading day's fetches all share that day, so the dedup per day is unchanged."""
    import datetime as dt

    from refinery.runtime import as_of_date

    bronze = tables.bar_fetches(spark, folder)
    if period == "max":
        return market.period_window(market.silver_bars(market.stage_bars(bronze)), period, as_of)
    end = as_of_date(as_of) + dt.timedelta(days=2)
    start = market.period_start(period, as_of)
    cond = F.col("date") < F.lit(dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc))
    if start is not None:
        lo = start - dt.timedelta(days=1)
        cond = cond & (F.col("date") >= F.lit(dt.datetime(lo.year, lo.month, lo.day, tzinfo=dt.timezone.utc)))
    return market.period_window(market.silver_bars(market.stage_bars(bronze.filter(cond))), period, as_of)


def calendar_averages(spark: SparkSession, folder: str) -> DataFrame:
    return market.calendar_moving_averages(silver_frame(spark, folder))


def return_anomalies(spark: SparkSession, folder: str, window: int = 20, threshold: float = 3.0) -> DataFrame:
    return market.return_anomalies(silver_frame(spark, folder), window, threshold)


def symbol_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return market.symbol_integrity(silver_frame(spark, folder), tables.watchlist(spark, folder))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four market models, computed from one written silver table."""
    ws = new_workspace(spark, "market")
    staged = staged_bars(spark, folder)
    silver = write_table(market.silver_bars(staged), table_path(ws, "silver_stock_data"))
    return market.row_counts({
        "stg_stock_data": staged,
        "silver_stock_data": silver,
        "gold_daily_metrics": market.daily_metrics(silver),
        "gold_symbol_summary": market.symbol_summary(silver),
    })


# --- bronze audit -------------------------------------------------------------------------------


def file_null_check(spark: SparkSession, folder: str, critical=None) -> DataFrame:
    return audit.null_check(tables.bar_files(spark, folder), tables.bar_fetches(spark, folder), critical)


def file_type_check(spark: SparkSession, folder: str) -> DataFrame:
    return audit.type_check(tables.bar_files(spark, folder))


def file_range_check(spark: SparkSession, folder: str) -> DataFrame:
    return audit.range_check(tables.bar_files(spark, folder), tables.bar_fetches(spark, folder))


def file_verdicts(spark: SparkSession, folder: str, critical=None) -> DataFrame:
    return audit.verdicts(tables.bar_files(spark, folder), tables.bar_fetches(spark, folder), critical)


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.summary(file_verdicts(spark, folder))


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Departures of the listed bronze files from the declared bar layout."""
    return audit.layout_drift(tables.bar_files(spark, folder))


def file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.profile(tables.bar_files(spark, folder), tables.bar_fetches(spark, folder))


def promote_passed_files(bronze: DataFrame, verdict: DataFrame, path: str) -> DataFrame:
    """Copy rows of files that passed every check to ``path``, one partition per file, and return the
    promoted rows.

    Promoting again replaces the partition of each file that passes.  The list of passed files is kept in
    ``<path>_files``; :func:`read_promoted` returns their rows alone, so a file that fails on a later run
    no longer counts although its earlier partition is still stored.
    """
    passed = write_table(verdict.filter("all_checks_passed").select(F.col("file_name").alias("source_file")),
                         f"{path}_files")
    rows = bronze.join(passed, "source_file", "left_semi").select(*schemas.BRONZE_BARS.fieldNames())
    write_table(rows, path, partition_by=["source_file"])
    return read_promoted(bronze.sparkSession, path)


def read_promoted(spark: SparkSession, path: str) -> DataFrame:
    """The promoted bars of the files that passed the latest audit."""
    passed = spark.read.schema("source_file string").parquet(f"{path}_files")
    rows = spark.read.schema(schemas.BRONZE_BARS).parquet(path)
    return rows.join(passed, "source_file", "left_semi").select(*schemas.BRONZE_BARS.fieldNames())


def bronze_promotion(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    ws = _ws(spark, workspace, "market")
    return promote_passed_files(
        tables.bar_fetches(spark, folder), file_verdicts(spark, folder), table_path(ws, "promoted_bars")
    )


# --- bronze append and incremental silver -------------------------------------------------------


def batch_name(symbol, fetched_at) -> "F.Column":
    """``stock_data_<symbol>_<yyyyMMdd_HHmmss>`` of a fetch, from its UTC fetch clock (zone-free)."""
    micros = F.unix_micros(fetched_at)
    day = F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
    secs = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / 1_000_000).cast("int")
    parts = (F.floor(secs / 3600), F.floor(secs % 3600 / 60), secs % 60)
    hms = F.concat(*[F.lpad(x.cast("int").cast("string"), 2, "0") for x in parts])
    return F.concat(F.lit("stock_data_"), symbol, F.lit("_"), F.date_format(day, "yyyyMMdd"), F.lit("_"), hms)


def append_batches(rows: DataFrame, path: str) -> DataFrame:
    """Append bar batches to an append-only bronze dataset partitioned by ``batch_id``.

    ``batch_id`` is the fetch file's name without ``.parquet``.  Only batches with rows are written; a
    batch already present is replaced (dynamic partition overwrite), others stay.
    """
    batched = rows.withColumn("batch_id", F.regexp_replace("source_file", r"\.parquet$", ""))
    return write_table(batched, path, partition_by=["batch_id"])


def bronze_append(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    ws = _ws(spark, workspace, "market")
    return append_batches(tables.bar_fetches(spark, folder), table_path(ws, "bronze_bars"))


_MONTH = "trade_month"


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH, F.date_format(F.col("trade_date"), "yyyy-MM"))


def merge_into_silver(staged_new: DataFrame, path: str, first: bool = False) -> DataFrame:
    """Merge newly staged bars into the silver table at ``path`` so the result equals a full rebuild.

    The table holds the latest staged fetch of every (symbol, trade_date), partitioned by trade month;
    rows that break a business rule stay in it without a ``silver_timestamp`` and are hidden by
    :func:`read_merged_silver`.  A later merge thus knows that a broken fetch replaced an older one, and a
    month whose last valid row goes is rewritten like any other.  A merge rereads only the months the new
    rows touch and rewrites those (dynamic partition overwrite); merging the same rows again changes nothing.
    """
    spark = staged_new.sparkSession
    cols = schemas.STAGED_COLUMNS + [_MONTH]
    merged = _with_month(market.latest_fetch(staged_new)).select(*cols)
    if not first:
        # A short list bounded by the calendar, used as a partition filter.
        months = sorted(r[0] for r in _with_month(staged_new).select(_MONTH).distinct().collect())
        if not months:
            return read_merged_silver(spark, path)
        old = _merged_table(spark, path).filter(F.col(_MONTH).isin(months))
        rest = [c for c in cols if c not in ("symbol", "trade_date", "ingestion_timestamp")]
        merged = latest_per_key(old.select(*cols).unionByName(merged), ["symbol", "trade_date"],
                                ["ingestion_timestamp"], rest)
    stamp = F.when(market.business_rules(merged), market.run_clock())
    write_table(merged.select(*schemas.STAGED_COLUMNS, stamp.alias("silver_timestamp"), _MONTH), path,
                partition_by=[_MONTH])
    return read_merged_silver(spark, path)


def _merged_table(spark: SparkSession, path: str) -> DataFrame:
    layout = T.StructType([*schemas.SILVER_BARS.fields, T.StructField(_MONTH, T.StringType())])
    return spark.read.schema(layout).parquet(path)


def read_merged_silver(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The silver bars of a merged table, or of some of its months (``yyyy-MM``): its rows that obey the business rules."""
    table = _merged_table(spark, path)
    table = table if months is None else table.filter(F.col(_MONTH).isin(months))
    return table.filter("silver_timestamp is not null").select(*schemas.SILVER_COLUMNS)


def silver_upsert(spark: SparkSession, folder: str, cutoff=None, steps: int = 2,
                  workspace: str | None = None) -> DataFrame:
    """Build silver from bars fetched at or before ``cutoff``, then merge later fetches in ``steps``
    slices of fetch time.  ``cutoff`` defaults to the median fetch time."""
    ws = _ws(spark, workspace, "market")
    staged = staged_bars(spark, folder)
    t = F.unix_micros("ingestion_timestamp")
    if cutoff is None:
        cut = staged.agg(F.percentile_approx(t, 0.5).alias("c")).first()["c"]
    else:
        cut = spark.range(1).select(F.unix_micros(F.lit(cutoff).cast("timestamp")).alias("c")).first()["c"]
    silver_path = table_path(ws, "silver_stock_data")
    out = merge_into_silver(staged.filter(t <= F.lit(cut)), silver_path, first=True)
    later = staged.filter(t > F.lit(cut))
    bounds = later.agg(F.min(t).alias("lo"), F.max(t).alias("hi")).first()
    if bounds["lo"] is not None:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        edges = sorted({lo + (hi - lo) * i // steps for i in range(1, steps)} | {hi})
        prev = cut
        for e in edges:
            out = merge_into_silver(later.filter((t > F.lit(prev)) & (t <= F.lit(e))), silver_path)
            prev = e
    return out


# --- full refresh -------------------------------------------------------------------------------


def market_refresh(spark: SparkSession, folder: str, as_of=None, workspace: str | None = None,
                   database: str | None = None, enforce: bool = False, run_tests: bool = True) -> DataFrame:
    """Audit bronze, rebuild staging, silver and both gold tables, run the three assertions after the
    writes, and report counts as (item, value) rows; ``ok`` is 1 only when every assertion is empty.

    The audit only reports, unless ``enforce`` is set: then staging reads the promoted rows of files that
    passed.  Without ``run_tests`` the assertions and ``ok`` are left out.  With ``database``, the silver
    and gold tables are also registered there with a comment and a ``quality`` property.
    """
    ws = _ws(spark, workspace, "refresh")
    values = _refresh(spark, tables.bar_files(spark, folder), tables.bar_fetches(spark, folder), ws, as_of, database,
                      enforce, run_tests)
    return write_table(_report(spark, values), table_path(ws, "run_report"))


def validated_refresh(spark: SparkSession, folder: str, as_of=None, run_tests: bool = True,
                      workspace: str | None = None) -> DataFrame:
    """The market refresh over validated files only; returns the gold symbol summary it wrote.  The run's
    counts and its ``ok`` mark are in the workspace's ``run_report`` table."""
    ws = _ws(spark, workspace, "validated")
    market_refresh(spark, folder, as_of, ws, enforce=True, run_tests=run_tests)
    return spark.read.parquet(table_path(ws, "gold_symbol_summary"))


def full_pipeline(spark: SparkSession, folder: str, fetch=None, fetched_at=None, period: str = "1mo",
                  interval: str = "1d", as_of=None, workspace: str | None = None) -> DataFrame:
    """The whole market run: with ``fetch``, every watchlist symbol is fetched first and each
    non-empty fetch appended to bronze as a batch; then the bronze audit (fetched batches listed from
    their written files), staging, silver, gold and the assertions run over all bronze rows.

    Reports the refresh counts plus ``fetched_symbols`` and ``failed_symbols`` when fetching.
    """
    import datetime as dt

    from refinery.sources.ingest import ingest
    from refinery.sources.listing import list_files

    ws = _ws(spark, workspace, "pipeline")
    listing, bronze = tables.bar_files(spark, folder), tables.bar_fetches(spark, folder)
    extra = {}
    if fetch is not None:
        when = fetched_at or dt.datetime.now(dt.timezone.utc)
        path = table_path(ws, "bronze_bars")
        fetched, status = ingest(tables.watchlist(spark, folder), fetch, path, when, period, interval)
        status_row = status.agg(F.count_if(F.col("error").isNull()).alias("ok"),
                                F.count_if(F.col("error").isNotNull()).alias("failed")).first()
        extra = {"fetched_symbols": status_row["ok"], "failed_symbols": status_row["failed"]}
        # One listing row per fetched batch: its written files' sizes and footer schema.
        parts = list_files(spark, path, "batch_id=*/*.parquet")
        batch_files = (
            fetched.select("source_file", F.input_file_name().alias("_path"))
            .withColumn("file_name", F.element_at(F.split("_path", "/"), -1)).select("source_file", "file_name")
            .distinct()
        )
        fetched_listing = (
            parts.join(batch_files, "file_name")
            .groupBy(F.col("source_file").alias("file_name"))
            .agg(F.sum("size_bytes").alias("size_bytes"), F.max("modified_at").alias("modified_at"),
                 F.first("columns").alias("columns"))
            .select(*schemas.BAR_FILES.fieldNames())
        )
        listing = listing.unionByName(fetched_listing)
        bronze = bronze.unionByName(fetched.select(*schemas.BRONZE_BARS.fieldNames()))
    values = _refresh(spark, listing, bronze, ws, as_of, None)
    values.update(extra)
    return _report(spark, values)


def _refresh(spark: SparkSession, listing: DataFrame, bronze: DataFrame, ws: str, as_of, database,
             enforce: bool = False, run_tests: bool = True) -> dict:
    verdict = write_table(audit.verdicts(listing, bronze), table_path(ws, "bronze_audit"))
    audit_row = audit.summary(verdict).first()
    if enforce:
        bronze = promote_passed_files(bronze, verdict, table_path(ws, "promoted_bars"))
    staged = market.stage_bars(bronze)
    staged.createOrReplaceTempView("stg_stock_data")
    silver = write_table(market.silver_bars(staged), table_path(ws, "silver_stock_data"))
    daily = write_table(market.daily_metrics(silver), table_path(ws, "gold_daily_metrics"))
    summary = write_table(market.symbol_summary(silver), table_path(ws, "gold_symbol_summary"))
    if database:
        from refinery.sources.layers import register_table

        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, quality, comment in (
            ("silver_stock_data", "silver", "Latest fetch per symbol and day, business rules applied"),
            ("gold_daily_metrics", "gold", "Daily indicators and trailing moving averages per symbol"),
            ("gold_symbol_summary", "gold", "Coverage, price, volume and return statistics per symbol"),
        ):
            register_table(spark, f"{database}.{name}", table_path(ws, name), comment, {"quality": quality})
    assertions = {
        "null_violations": market.null_violations(silver),
        "rule_violations": market.rule_violations(silver),
        "stale_symbols": market.stale_symbols(silver, as_of),
    } if run_tests else {}
    counts = market.row_counts({
        "stg_stock_data": staged,
        "silver_stock_data": silver,
        "gold_daily_metrics": daily,
        "gold_symbol_summary": summary,
        **assertions,
    }).collect()
    values = {r["layer"]: int(r["row_count"]) for r in counts}
    values.update(total_files=audit_row["total_files"], valid_files=audit_row["valid_files"],
                  invalid_files=audit_row["invalid_files"])
    if run_tests:
        values["ok"] = int(not any(values[name] for name in assertions))
    return values


def _report(spark: SparkSession, values: dict) -> DataFrame:
    """The run report: one (item, value) row per count (a handful of numbers)."""
    return spark.createDataFrame([(k, int(v)) for k, v in values.items()], "item string, value bigint")


def resampled_minute_bars(spark: SparkSession, folder: str, interval: str = "1d") -> DataFrame:
    return market.resample(tables.minute_bars(spark, folder), interval)


def fetch_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return market.fetch_revisions(staged_bars(spark, folder))


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return market.watchlist_coverage(silver_frame(spark, folder), tables.watchlist(spark, folder))
