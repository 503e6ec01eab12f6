"""Market models: staged bars, clean silver bars, daily indicators, per-symbol summary and checks.

The chain is ``bronze → stage_bars → silver_bars → (daily_metrics, symbol_summary)``.  Each step is a
``DataFrame → DataFrame`` function; the jobs in :mod:`refinery.plans.market_jobs` decide what is
written.  Windows are partitioned by symbol: a symbol's daily history is bounded by the calendar
(about 252 bars a year), so the per-symbol sort stays small however many symbols there are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery import schemas
from refinery.functions import bars as fb
from refinery.functions.numbers import reported
from refinery.functions.timeconv import local_date
from refinery.operators.latest import latest_per_key
from refinery.runtime import as_of_date

MARKET_TZ = "America/New_York"
# Columns a staged bar must have; a row missing any of them is dropped before deduplication.
CRITICAL_STAGED = ["symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume"]


def run_clock() -> Column:
    """The audit stamp of a run: one value for every row of a query."""
    return F.current_timestamp()


def stage_bars(bronze: DataFrame, market_tz: str = MARKET_TZ, stamp: Column | None = None, keep=()) -> DataFrame:
    """Staged bars: standard names and types, defaults for dividends and splits, range and return.

    NaN prices count as missing.  Rows missing a critical field are dropped; no business rule is applied
    here, so zero opens, negative volumes and inverted ranges stay.  ``keep`` carries extra columns along.
    """
    stamp = run_clock() if stamp is None else stamp
    o, h, lo, c = (fb.nan_to_null(x) for x in ("open", "high", "low", "close"))
    staged = bronze.select(
        local_date("date", market_tz).alias("trade_date"),
        F.upper("symbol").alias("symbol"),
        o.cast("double").alias("open_price"),
        h.cast("double").alias("high_price"),
        lo.cast("double").alias("low_price"),
        c.cast("double").alias("close_price"),
        F.col("volume").cast("bigint").alias("volume"),
        F.coalesce(F.col("dividends").cast("double"), F.lit(0.0)).alias("dividends"),
        F.coalesce(F.col("stock_splits").cast("double"), F.lit(0.0)).alias("stock_splits"),
        fb.daily_range(h, lo).alias("daily_range"),
        fb.open_to_close_pct(o, c).alias("daily_return_pct"),
        "data_source",
        "ingestion_timestamp",
        stamp.alias("transformed_timestamp"),
        *keep,
    )
    return staged.dropna(subset=CRITICAL_STAGED)


def latest_fetch(staged: DataFrame) -> DataFrame:
    """One staged bar per (symbol, trade_date): the latest fetch, ties by the other staged columns."""
    rest = [c for c in schemas.STAGED_COLUMNS if c not in ("symbol", "trade_date", "ingestion_timestamp")]
    return latest_per_key(staged, ["symbol", "trade_date"], ["ingestion_timestamp"], rest)


def business_rules(df: DataFrame | None = None) -> Column:
    """Silver rules: a proper range, positive open and close, non-negative volume (``df`` is unused;
    the rule is a column expression over the staged names)."""
    return (
        (F.col("high_price") >= F.col("low_price"))
        & (F.col("open_price") > 0)
        & (F.col("close_price") > 0)
        & (F.col("volume") >= 0)
    )


def silver_bars(staged: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Clean bars: the latest fetch per symbol and day, then the business rules.

    The rules run after the dedup, so a day whose newest fetch breaks one disappears.
    """
    stamp = run_clock() if stamp is None else stamp
    latest = latest_fetch(staged)
    return latest.filter(business_rules(latest)).select(*schemas.STAGED_COLUMNS, stamp.alias("silver_timestamp"))


def _symbol_window() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def daily_metrics(silver: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Per symbol and day: typical price, notional, volatility ratio, return per million shares and
    trailing 5- and 10-row moving averages (rows, not days; early rows average what exists)."""
    stamp = run_clock() if stamp is None else stamp
    w = _symbol_window()
    h, lo, c, v = (F.col(x) for x in ("high_price", "low_price", "close_price", "volume"))
    typical = fb.typical_price(h, lo, c)
    return silver.select(
        "trade_date", "symbol", "open_price", "high_price", "low_price", "close_price", "volume",
        "daily_range", "daily_return_pct",
        typical.alias("typical_price"),
        (typical * v).alias("notional_value"),
        fb.volatility_ratio(h, lo, c).alias("price_volatility_ratio"),
        fb.return_per_million_volume(F.col("daily_return_pct"), v).alias("return_per_million_volume"),
        reported(F.avg(c).over(w.rowsBetween(-4, 0))).alias("ma_5_close"),
        reported(F.avg(c).over(w.rowsBetween(-9, 0))).alias("ma_10_close"),
        reported(F.avg(v).over(w.rowsBetween(-9, 0))).alias("ma_10_volume"),
        stamp.alias("gold_timestamp"),
    )


def symbol_summary(silver: DataFrame, stamp: Column | None = None) -> DataFrame:
    """One row per symbol: coverage, price extremes and spread, volume and return statistics.

    ``total_return_pct`` compares the highest close with the lowest open, in any order.
    """
    stamp = run_clock() if stamp is None else stamp
    agg = silver.groupBy("symbol").agg(
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("total_trading_days"),
        F.min("low_price").alias("all_time_low"),
        F.max("high_price").alias("all_time_high"),
        reported(F.avg("close_price")).alias("avg_close_price"),
        reported(F.stddev_pop("close_price")).alias("price_std_dev"),
        reported(F.avg("volume")).alias("avg_volume"),
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        F.sum("volume").alias("total_volume"),
        reported(F.avg("daily_return_pct")).alias("avg_daily_return"),
        reported(F.stddev_pop("daily_return_pct")).alias("return_volatility"),
        F.min("daily_return_pct").alias("worst_daily_return"),
        F.max("daily_return_pct").alias("best_daily_return"),
        F.max("close_price").alias("_max_close"),
        F.min("open_price").alias("_min_open"),
    )
    return agg.select(
        *schemas.SYMBOL_SUMMARY_COLUMNS[:-2],
        (F.try_divide(F.col("_max_close") - F.col("_min_open"), F.col("_min_open")) * F.lit(100.0)).alias(
            "total_return_pct"
        ),
        stamp.alias("last_updated"),
    )


# --- assertions and reports over silver ---------------------------------------------------------


def null_violations(silver: DataFrame) -> DataFrame:
    """Silver rows with a NULL in any critical column (empty when silver is built by :func:`silver_bars`)."""
    cond = F.lit(False)
    for c in ["trade_date", "symbol", "open_price", "high_price", "low_price", "close_price", "volume"]:
        cond = cond | F.col(c).isNull()
    return silver.filter(cond)


def rule_violations(silver: DataFrame) -> DataFrame:
    """Silver rows breaking a price or volume rule; a negative low alone is allowed."""
    return silver.filter(
        (F.col("high_price") < F.col("low_price"))
        | (F.col("open_price") <= 0)
        | (F.col("close_price") <= 0)
        | (F.col("volume") < 0)
    )


def stale_symbols(silver: DataFrame, as_of=None, limit_days: int = 7) -> DataFrame:
    """Symbols whose latest bar is more than ``limit_days`` before the run date."""
    run_date = F.lit(as_of_date(as_of))
    latest = silver.groupBy("symbol").agg(F.max("trade_date").alias("latest_trade_date"))
    age = F.datediff(run_date, F.col("latest_trade_date")).cast("bigint")
    return latest.select("symbol", "latest_trade_date", age.alias("days_since_last_trade")).filter(
        F.col("days_since_last_trade") > limit_days
    )


def preview(silver: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest (symbol, trade_date): a top-k, not a full sort."""
    return silver.orderBy("symbol", "trade_date").limit(n)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One (layer, row_count) row per named frame; an empty frame gives 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- look-back periods --------------------------------------------------------------------------

PERIOD_CODES = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")


def period_start(period: str, as_of=None) -> _dt.date | None:
    """Exclusive lower bound of a look-back period ending at ``as_of`` (``ytd``: inclusive 1 January).

    Returns None for ``max``.  Months and years subtract calendar units, clamping to the month's end.
    """
    end = as_of_date(as_of)
    if period == "max":
        return None
    if period == "ytd":
        return _dt.date(end.year, 1, 1) - _dt.timedelta(days=1)
    if period.endswith("d"):
        return end - _dt.timedelta(days=int(period[:-1]))
    if period.endswith("mo"):
        months = int(period[:-2])
    elif period.endswith("y"):
        months = 12 * int(period[:-1])
    else:
        raise ValueError(f"unknown period code {period!r}; expected one of {PERIOD_CODES}")
    y, m = divmod(end.year * 12 + end.month - 1 - months, 12)
    m += 1
    import calendar

    return _dt.date(y, m, min(end.day, calendar.monthrange(y, m)[1]))


def period_window(silver: DataFrame, period: str = "1mo", as_of=None) -> DataFrame:
    """Silver rows with as_of - period < trade_date <= as_of; ``max`` keeps every row."""
    if period not in PERIOD_CODES:
        raise ValueError(f"unknown period code {period!r}; expected one of {PERIOD_CODES}")
    if period == "max":
        return silver
    end = as_of_date(as_of)
    start = period_start(period, as_of)
    cond = F.col("trade_date") <= F.lit(end)
    if start is not None:
        cond = cond & (F.col("trade_date") > F.lit(start))
    return silver.filter(cond)


# --- extensions over silver ---------------------------------------------------------------------


def calendar_moving_averages(silver: DataFrame, short_days: int = 7, long_days: int = 30) -> DataFrame:
    """Trailing means of close over calendar days (RANGE frames on the day number), with row counts."""
    day = F.unix_date(F.col("trade_date")).cast("bigint")
    base = silver.select("symbol", "trade_date", "close_price", day.alias("_day"))
    w = Window.partitionBy("symbol").orderBy("_day")
    ws, wl = w.rangeBetween(-(short_days - 1), 0), w.rangeBetween(-(long_days - 1), 0)
    return base.select(
        "symbol", "trade_date", "close_price",
        reported(F.avg("close_price").over(ws)).alias(f"ma_{short_days}d_close"),
        F.count(F.lit(1)).over(ws).alias(f"rows_{short_days}d"),
        reported(F.avg("close_price").over(wl)).alias(f"ma_{long_days}d_close"),
        F.count(F.lit(1)).over(wl).alias(f"rows_{long_days}d"),
    )


def return_anomalies(silver: DataFrame, window: int = 20, threshold: float = 3.0) -> DataFrame:
    """Days whose return lies more than ``threshold`` trailing deviations from the trailing mean of the
    ``window`` earlier trading days of the same symbol."""
    w = _symbol_window()
    prev = w.rowsBetween(-window, -1)
    r = F.col("daily_return_pct")
    scored = silver.select(
        "symbol", "trade_date", "daily_return_pct",
        F.count(F.lit(1)).over(prev).alias("_n"),
        F.avg(r).over(prev).alias("trailing_mean"),
        F.stddev_pop(r).over(prev).alias("trailing_std"),
    )
    z = (F.col("daily_return_pct") - F.col("trailing_mean")) / F.col("trailing_std")
    return (
        scored.filter((F.col("_n") >= window) & (F.col("trailing_std") > 0))
        .withColumn("z_score", z)
        .filter(F.abs(F.col("z_score")) > threshold)
        .select("symbol", "trade_date", "daily_return_pct", reported(F.col("trailing_mean")).alias("trailing_mean"),
                reported(F.col("trailing_std")).alias("trailing_std"), reported(F.col("z_score")).alias("z_score"))
    )


def symbol_integrity(silver: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Silver symbols missing from the watchlist, and active watchlist symbols with no silver rows.

    Both sides are distinct symbol sets; the comparison is exact (case and spaces matter).
    """
    traded = silver.select("symbol").distinct()
    listed = watchlist.select("symbol", "active")
    not_listed = traded.join(listed.select("symbol"), "symbol", "left_anti").select(
        "symbol", F.lit("not_listed").alias("issue")
    )
    never = (
        listed.filter(F.col("active")).select("symbol").distinct()
        .join(traded, "symbol", "left_anti")
        .select("symbol", F.lit("never_fetched").alias("issue"))
    )
    return not_listed.unionByName(never)


# --- resampling ---------------------------------------------------------------------------------

INTERVAL_CODES = ("1m", "2m", "5m", "15m", "30m", "60m", "90m", "1h", "1d", "5d", "1wk", "1mo", "3mo")
_MINUTE = 60_000_000
_DAY = 86_400_000_000


def _bucket_wall_start(wall: Column, interval: str) -> Column:
    """Start of the bucket holding wall-clock microseconds ``wall``."""
    day = F.floor(wall / _DAY)
    if interval.endswith("m") and not interval.endswith("mo"):
        size = int(interval[:-1]) * _MINUTE
        return F.floor(wall / size) * size
    if interval == "1h":
        return F.floor(wall / (60 * _MINUTE)) * (60 * _MINUTE)
    if interval == "1d":
        return day * _DAY
    if interval == "5d":
        return F.floor(day / 5) * 5 * _DAY
    if interval == "1wk":  # 1970-01-01 was a Thursday: Monday-based weeks start 3 days earlier
        return (day - F.pmod(day + 3, F.lit(7))) * _DAY
    if interval in ("1mo", "3mo"):
        d = F.date_from_unix_date(day.cast("int"))
        start = F.trunc(d, "month" if interval == "1mo" else "quarter")
        return F.unix_date(start).cast("bigint") * _DAY
    raise ValueError(f"unknown interval {interval!r}; expected one of {INTERVAL_CODES}")


def resample(minutes: DataFrame, interval: str = "1d", market_tz: str = MARKET_TZ) -> DataFrame:
    """Coarser bars per symbol from one-minute bars: first open, highest high, lowest low, last close,
    summed volume and the minutes used.  Buckets follow the exchange's wall clock."""
    from refinery.functions.timeconv import local_micros, local_wall_to_instant

    o, h, lo, c = (fb.nan_to_null(x) for x in ("open", "high", "low", "close"))
    clean = minutes.select(
        "date", F.upper("symbol").alias("symbol"), o.alias("open"), h.alias("high"), lo.alias("low"),
        c.alias("close"), "volume", "dividends", "stock_splits", "ingestion_timestamp", "data_source",
    ).dropna(subset=["date", "symbol", "open", "high", "low", "close", "volume"])
    rest = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "data_source"]
    latest = latest_per_key(clean, ["symbol", "date"], ["ingestion_timestamp"], rest)
    wall = local_micros("date", market_tz)
    start = local_wall_to_instant(_bucket_wall_start(wall, interval), market_tz)
    return (
        latest.withColumn("bucket_start", start)
        .groupBy("symbol", "bucket_start")
        .agg(
            F.min_by("open", "date").alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.max_by("close", "date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("minutes"),
        )
    )


# --- fetch revisions and watchlist coverage ------------------------------------------------------


def fetch_revisions(staged: DataFrame) -> DataFrame:
    """Per symbol: trading days seen, days fetched more than once, days whose values changed between
    fetches (a fetch taken during the session stores a partial bar), and the largest close revision
    in percent of the lowest close fetched for that day.

    Two grouped aggregates (per day, then per symbol), both combined map-side.
    """
    values = F.struct("open_price", "high_price", "low_price", "close_price", "volume")
    per_day = staged.groupBy("symbol", "trade_date").agg(
        F.countDistinct("ingestion_timestamp").alias("fetches"),
        F.countDistinct(values).alias("versions"),
        F.try_divide(F.max("close_price") - F.min("close_price"), F.min("close_price")).alias("_rev"),
    )
    return per_day.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.count_if(F.col("fetches") > 1).alias("refetched_days"),
        F.count_if(F.col("versions") > 1).alias("revised_days"),
        (F.max("_rev") * F.lit(100.0)).alias("max_close_revision_pct"),
    )


def watchlist_coverage(silver: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist symbol: whether it is active, its silver coverage (first and last day, trading
    days) and its longest gap in calendar days between consecutive bars (NULL without two bars).

    The gap uses a window per symbol, whose size is bounded by the calendar.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    gaps = silver.select("symbol", "trade_date",
                         F.datediff("trade_date", F.lag("trade_date").over(w)).alias("_gap"))
    cover = gaps.groupBy("symbol").agg(
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.max("_gap").cast("bigint").alias("longest_gap_days"),
    )
    return watchlist.select("symbol", "active").join(cover, "symbol", "left").select(
        "symbol", "active", "first_trade_date", "last_trade_date",
        F.coalesce(F.col("trading_days"), F.lit(0)).cast("bigint").alias("trading_days"), "longest_gap_days",
    )
