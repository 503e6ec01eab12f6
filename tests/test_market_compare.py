"""Reconciliation and correlations on small bars, which are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery import schemas
from refinery.plans import market, market_compare


def noon(day):
    return dt.datetime(2024, 1, day, 17, tzinfo=dt.timezone.utc)


def test_reconciliation(spark):
    def bar(day, close, volume=10):
        return (noon(day), 1.0, 9.0, 1.0, close, volume, None, None)

    asked = [dt.datetime(2024, 2, 1, hour, tzinfo=dt.timezone.utc) for hour in range(5)]
    answers = [
        ("AB", asked[0], "1mo", "1d", 200, None, [bar(2, 99.0)]),  # an older answer
        ("ab", asked[2], "1mo", "1d", 200, None,
         [bar(3, 2.0), bar(4, 7.0), bar(4, 3.0), bar(5, float("nan")), bar(8, 4.0, 11), bar(9, 5.0), bar(10, 6.0)]),
        ("AB", asked[3], "1mo", "1d", 503, "busy", None),
        ("AB", asked[4], "1mo", "1d", 200, None, []),
        ("CD", asked[1], "1mo", "1d", None, "timeout", None),
    ]
    responses = spark.createDataFrame(answers, schemas.PROVIDER_RESPONSES)
    stored = [("AB", 2, 1.0), ("AB", 3, 2.0 + 1e-7), ("AB", 4, 3.0), ("AB", 5, 3.5), ("AB", 8, 4.0), ("AB", 10, 6.1),
              ("AB", 11, 1.0), ("CD", 3, 1.0)]
    bronze = spark.createDataFrame(
        [(noon(d), 1.0, 9.0, 1.0, c, 10, None, None, s, asked[0], "feed", "f") for s, d, c in stored],
        "date timestamp, open double, high double, low double, close double, volume long, dividends double, "
        "stock_splits double, symbol string, ingestion_timestamp timestamp, data_source string, source_file string")
    got = market_compare.reconcile(market.silver_bars(market.stage_bars(bronze)), responses).orderBy("trade_date").collect()
    assert [(r["symbol"], r["trade_date"].day, *r[2:]) for r in got] == [
        ("AB", 5, "missing_at_provider", None, 3.5, None, 10),
        ("AB", 8, "changed", 4.0, 4.0, 11, 10),
        ("AB", 9, "missing_in_silver", 5.0, None, 10, None),
        ("AB", 10, "changed", 6.0, 6.1, 10, 10),
    ]


@pytest.mark.parametrize("block_symbols", [2, 256])
def test_correlations_match_pairs_worked_out_one_by_one(spark, block_symbols):
    rng = random.Random(5)
    series = {s: {d: rng.gauss(0, 2) for d in range(60) if rng.random() < 0.7} for s in ("A", "A ", "B", "é", "Z")}
    series["flat"] = {d: 0.1 for d in range(40)}
    series["once"] = {3: 1.0}
    series["late"] = {d: rng.gauss(0, 1) for d in range(90, 99)}
    # Constant on the days it shares with "flat", far from it on the others.
    series["step"] = {d: 0.3 if d < 40 else 1e4 * d for d in range(70)}
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=d), x) for s, days in series.items() for d, x in days.items()]
    silver = spark.createDataFrame(rows, "symbol string, trade_date date, daily_return_pct double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in market_compare.return_correlations(silver, block_symbols).collect()}
    want = {}
    for a in series:
        for b in series:
            days = sorted(series[a].keys() & series[b].keys())
            if a < b and days:
                x, y = ([series[s][d] for d in days] for s in (a, b))
                varied = len(set(x)) > 1 and len(set(y)) > 1
                want[a, b] = (len(days), pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9) if varied else None)
    assert got == want


def test_no_bars_have_no_correlations(spark):
    silver = spark.createDataFrame([], "symbol string, trade_date date, daily_return_pct double")
    assert market_compare.return_correlations(silver).isEmpty()
    assert market_compare.return_correlations(silver.select("*", F.lit(1).alias("volume"))).columns == [
        "symbol_a", "symbol_b", "common_days", "correlation"]
