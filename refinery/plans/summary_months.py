"""The symbol summary kept by month, so that new bars update it without a scan of all history.

Every symbol and month has a state: day counts, extremes, and the count, mean and squared deviations of its measures.  States
merge exactly into the summary of all months.  An update computes anew only the states of symbols and months that its bars
touch and appends them with a higher version; readers take the newest.  A month whose last valid day goes gets an empty state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import schemas
from refinery.functions.numbers import reported
from refinery.plans import market
from refinery.plans.market_jobs import merge_into_silver, read_merged_silver, staged_bars
from refinery.runtime import new_workspace, table_path

# Measures whose mean and deviation the summary reports.
MEASURES = ("close_price", "volume", "daily_return_pct")
# Columns of a state that merge by their own function.
MERGED = {
    "first_trade_date": F.min, "last_trade_date": F.max, "total_trading_days": F.sum, "all_time_low": F.min, "all_time_high": F.max,
    "max_volume": F.max, "min_volume": F.min, "total_volume": F.sum, "worst_daily_return": F.min, "best_daily_return": F.max,
    "highest_close": F.max, "lowest_open": F.min,
}


def _month() -> Column:
    return F.date_format("trade_date", "yyyy-MM").alias("month")


def month_states(silver: DataFrame) -> DataFrame:
    """One state for each symbol and month of silver bars."""
    spread = (F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("squares")).alias(c) for c in MEASURES)
    return silver.groupBy("symbol", _month()).agg(
        F.min("trade_date").alias("first_trade_date"), F.max("trade_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("total_trading_days"), F.min("low_price").alias("all_time_low"), F.max("high_price").alias("all_time_high"),
        F.max("volume").alias("max_volume"), F.min("volume").alias("min_volume"), F.sum("volume").alias("total_volume"),
        F.min("daily_return_pct").alias("worst_daily_return"), F.max("daily_return_pct").alias("best_daily_return"),
        F.max("close_price").alias("highest_close"), F.min("open_price").alias("lowest_open"), *spread)


def update_states(changed: DataFrame, silver_path: str, path: str, version: int) -> None:
    """Append the new states of all symbols and months that ``changed`` bars touch; silver must hold the bars already.

    Only the touched months of silver are read.  The same update twice changes nothing."""
    spark = changed.sparkSession
    touched = changed.select("symbol", _month()).distinct()
    # A short list bounded by the calendar, used as a partition filter.
    months = sorted(r[0] for r in touched.select("month").distinct().collect())
    states = month_states(read_merged_silver(spark, silver_path, months))
    (touched.join(states, ["symbol", "month"], "left").fillna(0, ["total_trading_days"])
     .withColumn("version", F.lit(version)).write.mode("append").parquet(path))


def summary_of_states(states: DataFrame) -> DataFrame:
    """The symbol summary from appended states; symbols without any day left are gone."""
    columns = [c for c in states.columns if c not in ("symbol", "month", "version")]
    newest = states.groupBy("symbol", "month").agg(F.max_by(F.struct(*columns), "version").alias("state")).select("symbol", "state.*")
    # A symbol's months are bounded by the calendar.
    merged = newest.filter("total_trading_days > 0").groupBy("symbol").agg(
        *(merge(c).alias(c) for c, merge in MERGED.items()), *(F.collect_list(c).alias(c) for c in MEASURES))

    def total(measure: str, part) -> Column:
        return F.aggregate(F.filter(measure, lambda s: s["n"] > 0), F.lit(0.0), lambda so_far, s: so_far + part(s))

    for c in MEASURES:
        merged = merged.withColumn(f"{c}_n", total(c, lambda s: s["n"])).withColumn(
            f"{c}_mean", F.try_divide(total(c, lambda s: s["n"] * s["mean"]), f"{c}_n"))
        around = F.col(f"{c}_mean")
        squares = total(c, lambda s: s["squares"] + s["n"] * (s["mean"] - around) * (s["mean"] - around))
        merged = merged.withColumn(f"{c}_deviation", F.sqrt(F.try_divide(squares, f"{c}_n")))
    statistics = {
        "avg_close_price": "close_price_mean", "price_std_dev": "close_price_deviation", "avg_volume": "volume_mean",
        "avg_daily_return": "daily_return_pct_mean", "return_volatility": "daily_return_pct_deviation",
    }
    gain = F.try_divide(F.col("highest_close") - F.col("lowest_open"), "lowest_open") * F.lit(100.0)
    return merged.select(
        *(reported(F.col(statistics[c])).alias(c) if c in statistics else F.col(c) for c in schemas.SYMBOL_SUMMARY_COLUMNS[:-2]),
        gain.alias("total_return_pct"), market.run_clock().alias("last_updated"))


def updated_summary(spark: SparkSession, folder: str, updates: int = 2, workspace: str | None = None) -> DataFrame:
    """The symbol summary after a first load and ``updates`` later ones, each a slice of fetch time, ordered by symbol."""
    ws = workspace or new_workspace(spark, "summary")
    silver, states = table_path(ws, "silver_stock_data"), table_path(ws, "summary_months")
    staged, time = staged_bars(spark, folder), F.unix_micros("ingestion_timestamp")
    shares = [i / (updates + 1) for i in range(1, updates + 1)]
    edges = sorted(set(staged.agg(F.percentile_approx(time, shares)).first()[0] or []))
    for version, (after, upto) in enumerate(zip([None, *edges], [*edges, None])):
        new = staged if after is None else staged.filter(time > after)
        new = new if upto is None else new.filter(time <= upto)
        merge_into_silver(new, silver, first=version == 0)
        update_states(new, silver, states, version)
    return summary_of_states(spark.read.parquet(states)).orderBy("symbol")
