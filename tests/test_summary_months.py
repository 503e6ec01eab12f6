"""The summary merged from monthly states equals one built from all bars."""

import pytest
from pyspark.sql import functions as F

from refinery.plans import market
from refinery.plans.market_jobs import merge_into_silver, read_merged_silver, staged_bars
from refinery.plans.summary_months import summary_of_states, update_states, updated_summary


def same(got, want):
    got, want = ({r["symbol"]: r.asDict() for r in f.drop("last_updated").collect()} for f in (got, want))
    assert got.keys() == want.keys()
    for symbol, row in want.items():
        assert list(got[symbol]) == list(row)
        for name, value in row.items():
            assert got[symbol][name] == (pytest.approx(value, rel=1e-9, abs=2e-6) if isinstance(value, float) else value), (symbol, name)


def test_updates_equal_a_rebuild(spark, sf001, scratch):
    got = updated_summary(spark, sf001, workspace=scratch)
    same(got, market.symbol_summary(market.silver_bars(staged_bars(spark, sf001))))


def test_removed_days_and_touched_months(spark, data_root, scratch):
    silver, states = f"{scratch}/silver", f"{scratch}/states"
    staged = staged_bars(spark, f"{data_root}/sf0.001")
    merge_into_silver(staged, silver, first=True)
    update_states(staged, silver, states, 0)
    symbol, month = read_merged_silver(spark, silver).select("symbol", F.date_format("trade_date", "yyyy-MM")).orderBy("symbol", "trade_date").first()
    # Made up for the test: a later fetch with impossible prices, which takes every day of one month away.
    broken = (staged.filter((F.col("symbol") == symbol) & (F.date_format("trade_date", "yyyy-MM") == month))
              .withColumn("ingestion_timestamp", F.expr("ingestion_timestamp + interval 9 years")).withColumn("close_price", F.lit(-1.0)))
    merge_into_silver(broken, silver)
    for _ in range(2):
        update_states(broken, silver, states, 1)
    left = read_merged_silver(spark, silver)
    assert left.filter((F.col("symbol") == symbol) & (F.date_format("trade_date", "yyyy-MM") == month)).isEmpty()
    written = spark.read.parquet(states)
    assert {tuple(r) for r in written.filter("version = 1").select("symbol", "month", "total_trading_days").collect()} == {(symbol, month, 0)}
    same(summary_of_states(written), market.symbol_summary(left))
