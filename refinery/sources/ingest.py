"""Market ingest: fetch bars for every watchlist symbol from a price provider, stamp provenance and
append each non-empty fetch to bronze.

Symbols are rows, so fetches run in parallel on the executors (``mapInPandas``), never in a driver loop.
The provider is a caller-supplied function ``fetch(symbol, period, interval) -> pandas.DataFrame`` in the
provider's layout (``Date``/``date``, ``Open``, ``High``, ``Low``, ``Close``, ``Volume``, ``Dividends``,
``Stock Splits``).  A failed or empty fetch is skipped and reported, not raised.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery import schemas
from refinery.runtime import new_workspace, ship_with_tasks
from refinery.sources.layers import write_table

ship_with_tasks(__name__)

Fetch = Callable[[str, str, str], pd.DataFrame]
DEFAULT_SOURCE = "market_feed"
# Provider column names → bronze column names.
PROVIDER_COLUMNS = {
    "Date": "date", "Datetime": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close",
    "Volume": "volume", "Dividends": "dividends", "Stock Splits": "stock_splits",
}
_BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]
FETCH_RESULT = (
    "date timestamp, open double, high double, low double, close double, volume bigint, dividends double, "
    "stock_splits double, symbol string, ingestion_timestamp timestamp, data_source string, error string"
)


def _normalise(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.reset_index() if "Date" in getattr(bars.index, "names", []) else bars
    bars = bars.rename(columns={k: v for k, v in PROVIDER_COLUMNS.items() if k in bars.columns})
    for c in _BAR_COLUMNS:
        if c not in bars.columns:
            bars[c] = None
    out = bars[_BAR_COLUMNS].copy()
    out["date"] = pd.to_datetime(out["date"], utc=True)
    for c in ("open", "high", "low", "close", "dividends", "stock_splits"):
        out[c] = pd.to_numeric(out[c], errors="coerce").astype("float64")
    out["volume"] = pd.to_numeric(out["volume"], errors="coerce").round().astype("Int64")
    return out


def fetch_bars(symbols: DataFrame, fetch: Fetch, fetched_at: _dt.datetime, period: str = "1mo",
               interval: str = "1d", data_source: str = DEFAULT_SOURCE, partitions: int | None = None
               ) -> DataFrame:
    """Fetch every symbol's bars on the executors; one row per bar plus one ``error`` row per failed or
    empty symbol.  ``fetched_at`` is the run's fetch clock, stamped on every row."""
    stamp = pd.Timestamp(fetched_at).tz_convert("UTC") if pd.Timestamp(fetched_at).tzinfo else \
        pd.Timestamp(fetched_at).tz_localize("UTC")

    def run(batches):
        for pdf in batches:
            for symbol in pdf["symbol"]:
                try:
                    bars = fetch(symbol, period, interval)
                    if bars is None or len(bars) == 0:
                        raise ValueError("no data returned")
                    out = _normalise(bars)
                    out["symbol"], out["ingestion_timestamp"] = symbol, stamp
                    out["data_source"], out["error"] = data_source, None
                except Exception as err:  # a failed symbol is reported as a row, never raised
                    out = pd.DataFrame({c: [None] for c in _BAR_COLUMNS})
                    out["symbol"], out["ingestion_timestamp"] = symbol, stamp
                    out["data_source"], out["error"] = data_source, f"{type(err).__name__}: {err}"
                yield out

    # A watchlist is a small table read in one split: deal its symbols over all cores (or the given
    # number of tasks) so fetches run in parallel rather than one after another in one task.
    src = symbols.select("symbol").distinct()
    src = src.repartition(partitions or symbols.sparkSession.sparkContext.defaultParallelism, "symbol")
    return src.mapInPandas(run, FETCH_RESULT)


def with_batch_names(bars: DataFrame) -> DataFrame:
    """Add ``source_file`` = ``stock_data_<symbol>_<yyyyMMdd_HHmmss>.parquet`` of each fetch."""
    from refinery.plans.market_jobs import batch_name

    return bars.withColumn(
        "source_file", F.concat(batch_name(F.col("symbol"), F.col("ingestion_timestamp")), F.lit(".parquet"))
    )


def ingest(watchlist: DataFrame, fetch: Fetch, bronze_path: str, fetched_at: _dt.datetime, period: str = "1mo",
           interval: str = "1d", active_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fetch, stamp and append to the bronze dataset (one batch per symbol fetch).

    The provider's answers are written first, so that it is asked once per symbol and run, whatever happens to executors
    after.  Returns the bronze dataset read back and a per-symbol status frame (rows fetched, error).
    """
    from refinery.plans.market_jobs import append_batches

    symbols = watchlist.filter(F.col("active")) if active_only else watchlist
    answers = f"{new_workspace(watchlist.sparkSession, 'fetch')}/answers"
    fetched = write_table(fetch_bars(symbols, fetch, fetched_at, period, interval), answers)
    bars = with_batch_names(fetched.filter(F.col("error").isNull()).drop("error"))
    bronze = append_batches(bars.select(*schemas.BRONZE_BARS.fieldNames()), bronze_path)
    status = fetched.groupBy("symbol").agg(
        F.count("date").alias("rows_fetched"), F.max("error").alias("error")
    )
    return bronze, status
