"""Properties of the skew-safe operators: each equals a brute-force computation on small random input
that includes a hot key, ties, repeats and NULLs."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.operators.latest import latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),  # one key holds most rows
        st.integers(0, 200),  # minutes after BASE
        st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 2))),
    ),
    min_size=1, max_size=120,
)


@SETTINGS
@given(rows_strategy)
def test_latest_per_key_matches_sort(spark, rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"])
    df = spark.createDataFrame([(k, BASE + dt.timedelta(minutes=t), v) for k, t, v in rows],
                               "k string, ts timestamp, v double")
    got = {r["k"]: (r["ts"], r["v"]) for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    for k, g in pdf.groupby("k"):
        tmax = g["t"].max()
        vals = g[g["t"] == tmax]["v"]
        best = None if vals.isna().all() else vals.max()
        assert got[k][0] == BASE + dt.timedelta(minutes=int(tmax))
        assert (got[k][1] is None and best is None) or got[k][1] == best


def test_silver_upsert_is_a_full_rebuild_and_idempotent(spark, data_root, scratch):
    from refinery.plans import market, market_jobs
    from refinery.runtime import table_path

    folder = f"{data_root}/sf0.01"
    staged = market_jobs.staged_bars(spark, folder)
    full = {tuple(r) for r in market.silver_bars(staged).drop("silver_timestamp", "transformed_timestamp").collect()}
    silver = table_path(scratch, "silver")
    times = sorted(r[0] for r in staged.select("ingestion_timestamp").distinct().collect())
    cut = times[len(times) // 3]
    ts = F.col("ingestion_timestamp")
    market_jobs.merge_into_silver(staged.filter(ts <= F.lit(cut)), silver, first=True)
    market_jobs.merge_into_silver(staged.filter(ts > F.lit(cut)), silver)
    out = market_jobs.merge_into_silver(staged.filter(ts > F.lit(cut)), silver)  # again: no change
    got = [tuple(r) for r in out.drop("silver_timestamp", "transformed_timestamp").collect()]
    assert len(got) == len(set(got)) and set(got) == full


def test_left_join_keeps_patient_rows(spark, data_root):
    from refinery.plans import clinical
    from refinery.sources import tables

    ev = clinical.decode_messages(tables.hub_messages(spark, f"{data_root}/sf0.01"))
    patients = clinical.patient_records(ev)
    risk = clinical.patient_risk(patients, clinical.observation_stats(clinical.observation_records(ev)))
    assert risk.count() == patients.count()


def test_silver_keys_unique_and_repartition_invariant(spark, data_root):
    from refinery.plans import market
    from refinery.sources import tables

    bronze = tables.bar_fetches(spark, f"{data_root}/sf0.01")
    silver = market.silver_bars(market.stage_bars(bronze)).drop("transformed_timestamp", "silver_timestamp")
    assert silver.count() == silver.select("symbol", "trade_date").distinct().count()
    shuffled = market.silver_bars(market.stage_bars(bronze.repartition(7, "data_source").sortWithinPartitions(
        F.rand(3)))).drop("transformed_timestamp", "silver_timestamp")
    assert sorted(map(tuple, silver.collect())) == sorted(map(tuple, shuffled.collect()))
    assert market.null_violations(silver).count() == 0 and market.rule_violations(silver).count() == 0


def test_reappending_a_batch_changes_nothing(spark, data_root, scratch):
    from refinery.plans import market_jobs
    from refinery.runtime import table_path
    from refinery.sources import tables

    rows = tables.bar_fetches(spark, f"{data_root}/sf0.01")
    path = table_path(scratch, "bronze")
    first = market_jobs.append_batches(rows, path).count()
    one_batch = rows.filter(F.col("source_file") == rows.first()["source_file"])
    again = market_jobs.append_batches(one_batch, path)
    assert again.count() == first == rows.count()
