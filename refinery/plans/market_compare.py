"""Comparisons over silver bars: with the price provider's latest answers, and between symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans import market
from refinery.plans.market_jobs import silver_frame
from refinery.runtime import new_workspace, ship_with_tasks, table_path
from refinery.sources import tables
from refinery.sources.layers import write_table

ship_with_tasks(__name__)

COMPARED = ["open_price", "high_price", "low_price", "close_price", "volume"]
# Symbols in one block of the correlation matrix: two blocks with 40 years of days take some 40 MB.
BLOCK_SYMBOLS = 256


def latest_answers(responses: DataFrame) -> DataFrame:
    """The staged bars of each symbol's latest answer that holds any; of repeated days the last one counts."""
    answer = (
        responses.filter("status = 200 and size(bars) > 0")
        .groupBy(F.upper("symbol").alias("symbol"))
        .agg(F.max_by(F.struct("bars"), F.struct("requested_at", F.col("symbol").alias("written"))).alias("a"))
    )
    bars = answer.select("symbol", F.posexplode("a.bars").alias("position", "bar")).select(
        "symbol", "position", "bar.*", F.lit(None).cast("string").alias("data_source"),
        F.lit(None).cast("timestamp").alias("ingestion_timestamp"))
    return market.stage_bars(bars, keep=["position"]).groupBy("symbol", "trade_date").agg(
        F.max_by(F.struct(*COMPARED), "position").alias("provider"))


def reconcile(silver: DataFrame, responses: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Days on which silver and the provider's latest answer disagree, within the days the answer spans.

    Values may differ by ``tolerance`` times silver's value.  Symbols without an answer have no rows.
    """
    answers = latest_answers(responses)
    spans = answers.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    stored = silver.join(spans, "symbol").filter(F.col("trade_date").between(F.col("first"), F.col("last"))).select(
        "symbol", "trade_date", F.struct(*COMPARED).alias("silver"))
    p, s = F.col("provider"), F.col("silver")
    changed = F.lit(False)
    for c in COMPARED:
        changed = changed | (F.abs(p[c] - s[c]) > tolerance * F.abs(s[c]))
    issue = (F.when(s.isNull(), "missing_in_silver").when(p.isNull(), "missing_at_provider")
             .when(changed, "changed"))
    return answers.join(stored, ["symbol", "trade_date"], "full").withColumn("issue", issue).filter(
        "issue is not null").select(
        "symbol", "trade_date", "issue", p["close_price"].alias("provider_close"),
        s["close_price"].alias("silver_close"), p["volume"].alias("provider_volume"), s["volume"].alias("silver_volume"))


def _pearson(x: np.ndarray, y: np.ndarray) -> float | None:
    """Correlation of two series; None if one of them does not vary or there are fewer than two values."""
    if len(x) < 2 or (x == x[0]).all() or (y == y[0]).all():
        return None
    r = np.corrcoef(x, y)[0, 1]
    return float(r) if np.isfinite(r) else None


def correlate_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Every pair of symbols between two blocks (or within one), from sums over their common days.

    Where a sum of squares nearly cancels, the pair is worked out again from its own days."""
    left, right = rows["left"].iloc[0], rows["right"].iloc[0]
    days = np.unique(rows["day"])

    def grid(block):
        part = rows[rows["block"] == block]
        names, column = np.unique(part["symbol"].to_numpy(dtype=object), return_inverse=True)
        values = np.full((len(days), len(names)), np.nan)
        there = np.zeros(values.shape)
        line = np.searchsorted(days, part["day"])
        values[line, column], there[line, column] = part["daily_return_pct"], 1.0
        finite = np.where(np.isfinite(values), values, 0.0)
        centred = (finite - finite.sum(0) / np.maximum(there.sum(0), 1)) * there
        return names, values, there, centred, (there.astype(bool) & ~np.isfinite(values)).any(0)

    a_names, a_values, a_there, a, a_odd = grid(left)
    b_names, b_values, b_there, b, b_odd = (a_names, a_values, a_there, a, a_odd) if left == right else grid(right)
    n = a_there.T @ b_there
    i, j = np.nonzero(n)
    if left == right:
        i, j = i[i < j], j[i < j]
    n, sa, sb = n[i, j], (a.T @ b_there)[i, j], (a_there.T @ b)[i, j]
    saa, sbb, sab = ((a * a).T @ b_there)[i, j], (a_there.T @ (b * b))[i, j], (a.T @ b)[i, j]
    va, vb = saa - sa * sa / n, sbb - sb * sb / n
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (sab - sa * sb / n) / np.sqrt(va * vb)
    r = r.astype(object)
    for k in np.nonzero((va <= 1e-6 * saa) | (vb <= 1e-6 * sbb) | a_odd[i] | b_odd[j])[0]:
        common = (a_there[:, i[k]] * b_there[:, j[k]]).astype(bool)
        r[k] = _pearson(a_values[common, i[k]], b_values[common, j[k]])
    first, second = a_names[i], b_names[j]
    swap = first > second
    return pd.DataFrame({
        "symbol_a": np.where(swap, second, first), "symbol_b": np.where(swap, first, second),
        "common_days": n.astype("int64"), "correlation": pd.Series(r, dtype="float64"),
    })


def return_correlations(silver: DataFrame, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """How strongly the daily returns of every two symbols move together, over the days both have.

    The result has a row for each pair, so the work is cut into blocks of symbols, each pair of blocks a small
    matrix product, instead of joining every two bars of a day.
    """
    blocks = max(1, -(-silver.select("symbol").distinct().count() // block_symbols))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = silver.select("symbol", F.unix_date("trade_date").alias("day"), "daily_return_pct", block.alias("block"),
                         other.alias("other"))
    return rows.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).groupBy(
        "left", "right").applyInPandas(
        correlate_block, "symbol_a string, symbol_b string, common_days bigint, correlation double")


# --- jobs over a folder of raw tables -------------------------------------------------------------


def provider_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(silver_frame(spark, folder), tables.provider_responses(spark, folder))


def symbol_correlations(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    ws = workspace or new_workspace(spark, "market")
    return return_correlations(write_table(silver_frame(spark, folder), table_path(ws, "silver_stock_data")))
