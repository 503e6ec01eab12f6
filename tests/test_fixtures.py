"""Hand-worked cases: small inputs built here, expected values worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from refinery import schemas
from refinery.plans import clinical, market, market_jobs, search

UTC = dt.timezone.utc
LOAD1 = dt.datetime(2024, 1, 30, 22, 0, tzinfo=UTC)
LOAD2 = dt.datetime(2024, 1, 31, 22, 0, tzinfo=UTC)


def bar(load, sym, day, o, h, lo, c, v):
    when = dt.datetime(2024, 1, day, 5, 0, tzinfo=UTC)  # midnight in New York
    fetched = (LOAD1 if load == 1 else LOAD2).replace(tzinfo=None)
    src = f"stock_data_{sym}_{fetched:%Y%m%d_%H%M%S}.parquet"
    return (when, o, h, lo, c, v, 0.0, 0.0, sym, fetched.replace(tzinfo=UTC), "market_feed", src)


# Two loads of daily bars; load 2 was fetched after load 1.
BARS = [
    bar(1, "aaa", 23, 10.0, 12.0, 9.0, 11.0, 100),
    bar(2, "AAA", 23, 20.0, 24.0, 17.0, 22.0, 200),
    bar(1, "AAA", 24, 20.0, 21.0, 12.0, 15.0, 0),
    bar(2, "AAA", 24, 20.0, 21.0, 12.0, None, 50),
    bar(1, "AAA", 25, 10.0, 12.0, 10.0, 11.0, 400),
    bar(1, "AAA", 26, 10.0, 12.0, 9.0, 11.0, 100),
    bar(2, "AAA", 26, 10.0, 8.0, 9.0, 11.0, 100),
    bar(1, "BBB", 23, 0.0, 5.0, 0.0, 4.0, 10),
    bar(1, "BBB", 24, 4.0, 5.0, -1.0, 5.0, 10),
    bar(1, "BBB", 25, 4.0, 5.0, 3.0, 5.0, -1),
]


@pytest.fixture(scope="module")
def silver(spark):
    bronze = spark.createDataFrame(BARS, schemas.BRONZE_BARS)
    return market.silver_bars(market.stage_bars(bronze)).cache()


def test_staging_drops_only_missing_fields(spark):
    staged = market.stage_bars(spark.createDataFrame(BARS, schemas.BRONZE_BARS))
    assert staged.count() == 9
    bbb23 = staged.filter("symbol = 'BBB' AND trade_date = '2024-01-23'").first()
    assert bbb23["daily_return_pct"] is None  # zero open gives no return
    assert staged.filter("symbol = 'aaa'").count() == 0  # upper-cased


def test_silver_keeps_latest_fetch_then_rules(silver):
    got = {(r["symbol"], r["trade_date"].day): r for r in silver.collect()}
    assert sorted(got) == [("AAA", 23), ("AAA", 24), ("AAA", 25), ("BBB", 24)]
    assert got[("AAA", 23)]["close_price"] == 22.0  # newer fetch wins
    assert got[("AAA", 24)]["volume"] == 0  # newest row had a NULL close, older row survives
    assert got[("BBB", 24)]["low_price"] == -1.0  # a negative low passes


def test_daily_metrics(silver):
    rows = {(r["symbol"], r["trade_date"].day): r for r in market.daily_metrics(silver).collect()}
    a23, a24, a25, b24 = rows[("AAA", 23)], rows[("AAA", 24)], rows[("AAA", 25)], rows[("BBB", 24)]
    assert (a23["daily_range"], a23["daily_return_pct"], a23["typical_price"], a23["notional_value"]) == (7, 10, 21, 4200)
    assert a23["price_volatility_ratio"] == pytest.approx(0.318182, abs=1e-6)
    assert a23["return_per_million_volume"] == pytest.approx(50000)
    assert a24["return_per_million_volume"] is None and a24["ma_5_close"] == 18.5 and a24["ma_10_volume"] == 100
    assert a25["ma_5_close"] == 16 and a25["ma_10_volume"] == 200
    assert b24["return_per_million_volume"] == pytest.approx(2_500_000) and b24["ma_5_close"] == 5


def test_symbol_summary(silver):
    rows = {r["symbol"]: r for r in market.symbol_summary(silver).collect()}
    a, b = rows["AAA"], rows["BBB"]
    assert (a["total_trading_days"], a["all_time_low"], a["all_time_high"], a["avg_close_price"]) == (3, 10, 24, 16)
    assert a["price_std_dev"] == pytest.approx(4.546061, abs=1e-6)
    assert a["total_volume"] == 600
    assert a["avg_daily_return"] == pytest.approx(-1.666667, abs=1e-6)
    assert a["return_volatility"] == pytest.approx(16.499158, abs=1e-6)
    assert a["total_return_pct"] == pytest.approx(120)
    assert (b["price_std_dev"], b["return_volatility"], b["total_return_pct"]) == (0.0, 0.0, 25.0)


def test_freshness_limit_is_exclusive(silver):
    stale = market.stale_symbols(silver, dt.date(2024, 2, 1)).collect()
    assert [(r["symbol"], r["days_since_last_trade"]) for r in stale] == [("BBB", 8)]


def test_assertions_empty_on_silver_and_catch_dirty_rows(spark, silver):
    assert market.null_violations(silver).count() == 0
    assert market.rule_violations(silver).count() == 0
    dirty = silver.withColumn("open_price", F.lit(0.0))
    assert market.rule_violations(dirty).count() == silver.count()


def test_moving_average_frames_count_rows(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=3 * i), "X", float(i + 1)) for i in range(12)]
    df = spark.createDataFrame(rows, "trade_date date, symbol string, close_price double")
    df = df.select("trade_date", "symbol", F.col("close_price").alias("open_price"), "close_price",
                   F.col("close_price").alias("high_price"), F.col("close_price").alias("low_price"),
                   F.lit(1).cast("bigint").alias("volume"), F.lit(0.0).alias("daily_range"),
                   F.lit(0.0).alias("daily_return_pct"))
    last = market.daily_metrics(df).orderBy(F.desc("trade_date")).first()
    assert (last["ma_5_close"], last["ma_10_close"]) == (10, 7.5)


def test_period_codes():
    d = dt.date(2024, 3, 31)
    assert market.period_start("1mo", d) == dt.date(2024, 2, 29)  # clamped to the month's end
    assert market.period_start("ytd", d) == dt.date(2023, 12, 31)
    assert market.period_start("5d", d) == dt.date(2024, 3, 26)
    assert market.period_start("1y", dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
    assert market.period_start("max", d) is None


# --- file audit -----------------------------------------------------------------------------------

FULL = [("date", "timestamp[us, tz=America/New_York]"), ("open", "double"), ("high", "double"), ("low", "double"),
        ("close", "double"), ("volume", "int64"), ("symbol", "string")]


def _layout(**changes):
    cols = [(n, changes.get(n, t)) for n, t in FULL if changes.get(n, t) is not None]
    return [{"name": n, "type": t} for n, t in cols]


def _file(name, columns, size=1000):
    return (name, size, dt.datetime(2024, 1, 31, tzinfo=UTC), columns)


def _row(file, o=10.0, h=12.0, lo=9.0, c=11.0, v=100):
    return (dt.datetime(2024, 1, 30, 5, tzinfo=UTC), o, h, lo, c, v, 0.0, 0.0, "AAA",
            dt.datetime(2024, 1, 31, tzinfo=UTC), "market_feed", file)


AUDIT_FILES = [
    _file("clean", _layout()),
    _file("zero_rows", _layout()),
    _file("zero_open_negative_volume", _layout()),
    _file("float_prices_double_volume", _layout(open="float", high="float", low="float", close="float",
                                                volume="double")),
    _file("nanosecond_times", _layout(date="timestamp[ns, tz=America/New_York]")),
    _file("null_and_nan_close", _layout()),
    _file("no_volume", _layout(volume=None)),
    _file("int_open", _layout(open="int64")),
    _file("inverted_range", _layout()),
    _file("negative_low", _layout()),
    _file("not_parquet", None, 512),
    _file("zero_bytes", None, 0),
]
AUDIT_ROWS = [
    _row("clean"),
    _row("zero_open_negative_volume", o=0.0, v=-5),
    _row("float_prices_double_volume"),
    _row("nanosecond_times"),
    _row("null_and_nan_close", c=None), _row("null_and_nan_close", c=float("nan")), _row("null_and_nan_close"),
    _row("no_volume", v=None),
    _row("int_open"),
    _row("inverted_range", h=8.0),
    _row("negative_low", lo=-1.0),
]


@pytest.fixture(scope="module")
def audit_inputs(spark):
    return (spark.createDataFrame(AUDIT_FILES, schemas.BAR_FILES),
            spark.createDataFrame(AUDIT_ROWS, schemas.BRONZE_BARS))


# --- clinical -------------------------------------------------------------------------------------


def message(i, resource_type, resource_id, ts, payload):
    body = json.dumps({"resourceType": resource_type, "resourceId": resource_id, "timestamp": ts,
                       "payload": json.dumps(payload)})
    return (i, 0, dt.datetime(2024, 1, 15, tzinfo=UTC), body.encode())


def patient(i, pid, birth, phone="555-0142", gender="male", name=True):
    # Made-up patient for the test.
    payload = {"resourceType": "Patient", "id": pid, "gender": gender, "birthDate": birth,
               "name": [{"family": "Doe", "given": ["Ann"]}] if name else [],
               "telecom": [{"system": "phone", "value": phone}] if phone is not None else []}
    return message(i, "Patient", pid, "2024-01-10T08:00:00Z", payload)


def observation(i, pid, value, ts):
    payload = {"resourceType": "Observation", "id": f"O{i}", "code": {"coding": [{"code": "hr"}]},
               "subject": {"reference": f"Patient/{pid}"}, "valueQuantity": {"value": value}}
    return message(i, "Observation", f"O{i}", ts, payload)


AGES = [
    ("1979-02-12", 45.0, "low_risk", True),
    ("1979-02-11", 45.002740, "medium_risk", True),
    ("1959-02-17", 65.0, "medium_risk", True),
    ("1959-02-16", 65.002740, "high_risk", True),
    ("1904-03-02", 120.0, "high_risk", True),
    ("1904-03-01", 120.002740, "high_risk", False),
    ("2025-01-31", -1.0, "low_risk", False),
    ("junk", None, "low_risk", False),
]


def test_ages_tiers_and_age_expectation(spark):
    msgs = [patient(i, f"P{i:010d}", b) for i, (b, _, _, _) in enumerate(AGES)]
    events = clinical.decode_messages(spark.createDataFrame(msgs, schemas.HUB_MESSAGES))
    stats = spark.createDataFrame([], "patient_id string, avg_observation_value double, last_observation_time timestamp")
    risk = {r["patient_id"]: r for r in clinical.patient_risk(clinical.patient_records(events), stats).collect()}
    for i, (_, age, tier, _) in enumerate(AGES):
        r = risk[f"P{i:010d}"]
        assert (r["age"] is None) if age is None else r["age"] == pytest.approx(age, abs=1e-6)
        assert r["risk_stratification"] == tier
    rep = {r["expectation"]: r for r in clinical.expectation_report(events).collect()}
    assert (rep["valid_age_range"]["passed"], rep["valid_age_range"]["failed"]) == (5, 3)


def test_masking_gender_and_empty_names(spark):
    msgs = [patient(0, "P1", "1980", "555-0142", "male"), patient(1, "P2", "1980-05", "1234", "female"),
            patient(2, "P3", "1980-05-06", "123", "Male", name=False), patient(3, "P4", None, None, "other")]
    rows = {r["patient_id"]: r for r in clinical.patient_records(
        clinical.decode_messages(spark.createDataFrame(msgs, schemas.HUB_MESSAGES))).collect()}
    assert [rows[p]["masked_phone"] for p in ("P1", "P2", "P3", "P4")] == ["555-****", "****", "123", None]
    assert [rows[p]["gender"] for p in ("P1", "P2", "P3", "P4")] == ["M", "F", "U", "U"]
    assert rows["P3"]["first_name"] is None and rows["P3"]["last_name"] is None
    assert rows["P1"]["birth_date"] == dt.date(1980, 1, 1) and rows["P2"]["birth_date"] == dt.date(1980, 5, 1)


def test_observation_stats_and_left_join(spark):
    msgs = [patient(0, "P1", "1980-01-01"), patient(1, "P2", "1980-01-01"),
            observation(2, "P1", 10.0, "2024-01-01T00:00:00Z"), observation(3, "P1", 20.0, "2024-01-02T00:00:00Z"),
            observation(4, "P1", None, "2024-01-03T00:00:00Z"), observation(5, "P9", 5.0, "2024-01-03T00:00:00Z")]
    events = clinical.decode_messages(spark.createDataFrame(msgs, schemas.HUB_MESSAGES))
    stats = clinical.observation_stats(clinical.observation_records(events))
    risk = {r["patient_id"]: r for r in clinical.patient_risk(clinical.patient_records(events), stats).collect()}
    assert sorted(risk) == ["P1", "P2"]  # the orphan observation gives no row
    assert risk["P1"]["avg_observation_value"] == 15.0
    assert risk["P1"]["last_observation_time"] == dt.datetime(2024, 1, 3)
    assert risk["P2"]["avg_observation_value"] is None


def test_malformed_and_unparsed_events_stay_in_bronze(spark):
    # Made-up bodies for the test: empty, an HTML error page, an unparseable time, no resource id.
    msgs = [(0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), b""),
            (1, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), b"<html>gateway</html>"),
            (2, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), b'{"resourceType":"Patient","resourceId":"P1","timestamp":"01/02/2024 10:00"}'),
            (3, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), b'{"resourceType":"Patient","timestamp":"2024-01-02 10:00:00"}')]
    df = spark.createDataFrame(msgs, schemas.HUB_MESSAGES)
    ev = {r["seq_no"]: r for r in clinical.decode_messages(df).collect()}
    assert ev[0]["resourceType"] is None and ev[1]["resourceType"] is None
    assert ev[2]["resourceId"] == "P1" and ev[2]["timestamp"] is None
    assert ev[3]["timestamp"] == dt.datetime(2024, 1, 2, 10, 0)
    assert clinical.patient_records(clinical.decode_messages(df)).count() == 0
    assert sorted(r["seq_no"] for r in clinical.malformed_messages(df).collect()) == [0, 1]


def test_document_text(spark):
    gold = spark.createDataFrame([("P1", 45.0, "F", None, None, "low_risk")],
                                 "patient_id string, age double, gender string, avg_observation_value double, "
                                 "last_observation_time timestamp, risk_stratification string")
    doc = search.documents(gold).first()
    assert doc["id"] == "note_P1"
    assert doc["content"] == ("Patient P1: Risk level low_risk. Average observation value: N/A. Age: 45.000000, "
                              "Gender: F")
    terms = {r["term"]: r["tf"] for r in search.postings(search.documents(gold)).collect()}
    assert terms["low"] == 1 and terms["risk"] == 2 and terms["p1"] == 1


def test_refresh_registers_tables_with_quality(spark, data_root):
    from refinery.plans import market_jobs

    report = {r["item"]: r["value"] for r in
              market_jobs.market_refresh(spark, f"{data_root}/sf0.01", database="refinery_check").collect()}
    assert report["ok"] in (0, 1) and report["silver_stock_data"] == report["gold_daily_metrics"]
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES refinery_check.gold_symbol_summary").collect()}
    assert props["quality"] == "gold"
    assert spark.table("refinery_check.silver_stock_data").count() == report["silver_stock_data"]


@pytest.mark.parametrize("period", ["1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max"])
def test_period_windows_against_python(spark, data_root, period):
    from refinery.plans import market_jobs

    folder = f"{data_root}/sf0.01"
    full = market.silver_bars(market_jobs.staged_bars(spark, folder)).select("symbol", "trade_date").collect()
    got = sorted((r["symbol"], r["trade_date"]) for r in
                 market_jobs.period_bars(spark, folder, period).select("symbol", "trade_date").collect())
    end, start = dt.date(2024, 2, 1), market.period_start(period, dt.date(2024, 2, 1))
    want = sorted((r["symbol"], r["trade_date"]) for r in full
                  if period == "max" or (start < r["trade_date"] <= end))
    assert got == want


@pytest.mark.parametrize("interval", ["1m", "2m", "5m", "15m", "30m", "60m", "90m", "1h", "1d", "5d", "1wk",
                                      "1mo", "3mo"])
def test_resample_against_pandas(spark, data_root, interval):
    import pandas as pd

    from refinery.plans import market_jobs

    folder = f"{data_root}/sf0.01"
    got = {(r["symbol"], r["us"]): r for r in market_jobs.resampled_minute_bars(spark, folder, interval)
           .withColumn("us", F.unix_micros("bucket_start")).collect()}
    raw = pd.read_parquet(f"{folder}/minute_bars.parquet")
    raw = raw.dropna(subset=["date", "symbol", "open", "high", "low", "close", "volume"])
    raw["symbol"] = raw["symbol"].str.upper()
    raw = raw.sort_values(["ingestion_timestamp", "open", "high", "low", "close", "volume"]).drop_duplicates(
        ["symbol", "date"], keep="last")
    local = raw["date"].dt.tz_convert("America/New_York").dt.tz_localize(None)
    if interval.endswith("m") and not interval.endswith("mo") or interval == "1h":
        minutes = 60 if interval == "1h" else int(interval[:-1])
        start = local.dt.floor(f"{minutes}min")
    elif interval == "1d":
        start = local.dt.floor("D")
    elif interval == "5d":
        days = (local.dt.floor("D") - pd.Timestamp("1970-01-01")).dt.days
        start = pd.Timestamp("1970-01-01") + pd.to_timedelta(days // 5 * 5, unit="D")
    elif interval == "1wk":
        day = local.dt.floor("D")
        start = day - pd.to_timedelta(day.dt.weekday, unit="D")
    else:
        start = local.dt.to_period("M" if interval == "1mo" else "Q").dt.start_time
    instant = start.dt.tz_localize("America/New_York").dt.tz_convert("UTC")
    raw["bucket"] = (instant - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(microseconds=1)
    raw = raw.sort_values("date")
    agg = raw.groupby(["symbol", "bucket"]).agg(open=("open", "first"), high=("high", "max"), low=("low", "min"),
                                                close=("close", "last"), volume=("volume", "sum"),
                                                minutes=("open", "size"))
    assert len(agg) == len(got)
    for (sym, bucket), row in agg.iterrows():
        g = got[(sym, bucket)]
        assert (g["open_price"], g["high_price"], g["low_price"], g["close_price"], g["volume"], g["minutes"]) == (
            row["open"], row["high"], row["low"], row["close"], row["volume"], row["minutes"])


def _values(df):
    return {tuple(r) for r in df.drop("silver_timestamp", "transformed_timestamp").collect()}


def test_a_month_whose_last_bar_goes_leaves_silver(spark, scratch):
    fetches = spark.createDataFrame([bar(1, "AAA", 23, 10.0, 12.0, 9.0, 11.0, 100),
                                     bar(2, "AAA", 23, 10.0, 12.0, 9.0, 11.0, -1)], schemas.BRONZE_BARS)
    staged = market.stage_bars(fetches)
    old = market_jobs.merge_into_silver(staged.filter("volume = 100"), f"{scratch}/silver", first=True)
    assert old.count() == 1
    merged = market_jobs.merge_into_silver(staged.filter("volume = -1"), f"{scratch}/silver")
    assert _values(merged) == _values(market.silver_bars(staged)) == set()


def test_a_file_that_starts_failing_is_no_longer_promoted(spark, scratch):
    fetches = spark.createDataFrame(BARS, schemas.BRONZE_BARS)
    files = fetches.select(F.col("source_file").alias("file_name")).distinct()
    every = files.withColumn("all_checks_passed", F.lit(True))
    assert market_jobs.promote_passed_files(fetches, every, f"{scratch}/bars").count() == len(BARS)
    fewer = files.withColumn("all_checks_passed", ~F.col("file_name").contains("BBB"))
    left = market_jobs.promote_passed_files(fetches, fewer, f"{scratch}/bars")
    assert left.count() == 7 and left.filter("symbol = 'BBB'").count() == 0


def test_validated_refresh_leaves_failed_files_out(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    got = market_jobs.validated_refresh(spark, folder, workspace=scratch).drop("last_updated")
    promoted = market.stage_bars(market_jobs.bronze_promotion(spark, folder))
    want = market.symbol_summary(market.silver_bars(promoted)).drop("last_updated")
    assert 0 < got.count() == want.count() and got.exceptAll(want).count() == 0
    untested = market_jobs.market_refresh(spark, folder, run_tests=False)
    assert untested.filter("item in ('ok', 'stale_symbols')").count() == 0


def test_encounters_take_the_first_arrival(spark):
    def encounter(i, end, **more):
        # Made-up stay for the test.
        return message(i, "Encounter", "E1", "2024-01-10T08:00:00Z", {
            "subject": {"reference": "Patient/P1"}, "class": "inpatient", "status": "finished",
            "period": {"start": "2024-01-10T08:00:00Z", "end": end}, **more})

    rows = [encounter(2, "2024-01-11T08:00:00Z"), encounter(1, "2024-01-10T09:30:00Z"),
            message(3, "Encounter", "E2", "2024-01-10T08:00:00Z", {})]
    got = clinical.encounter_records(clinical.decode_messages(spark.createDataFrame(rows, schemas.HUB_MESSAGES)))
    by_id = {r["encounter_id"]: r for r in got.collect()}
    assert by_id["E1"]["length_hours"] == 1.5 and by_id["E1"]["patient_id"] == "P1"
    assert by_id["E1"]["care_class"] == "inpatient" and set(by_id["E2"][1:]) == {None}


def test_documents_without_optional_gold_columns(spark):
    doc = search.documents(spark.createDataFrame([("P1", 45.0)], "patient_id string, age double")).first()
    assert doc["content"] == "Patient P1: Risk level unknown. Average observation value: N/A. Age: 45.000000, Gender: N/A"
    assert (doc["id"], doc["clinical_category"]) == ("note_P1", "unknown")


def test_keyword_scores_by_hand(spark):
    docs = spark.createDataFrame([("a", "low", "P1", None, "red red blue"), ("b", "low", "P2", None, "blue"),
                                  ("c", "high", "P3", None, "red")],
                                 "id string, clinical_category string, patient_id string, timestamp timestamp, content string")
    requests = spark.createDataFrame(
        [(1, "Red?", None, None, None, None, None), (2, "red", "high", None, None, None, 5), (3, "red", None, None, None, None, 0)],
        "request_id long, query_text string, filter_category string, filter_patient_id string, time_from timestamp, "
        "time_to timestamp, k int")
    got = {(r["request_id"], r["rank"]): (r["id"], round(r["score"], 6))
           for r in search.keyword_search(requests, docs, search.postings(docs)).collect()}
    # Three documents of mean length 5/3, two of them with "red": idf = ln(1 + 1.5 / 2.5) = 0.470004.
    one = 0.470004 * 1 * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 1 / (5 / 3)))
    two = 0.470004 * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / (5 / 3)))
    ranked = sorted([("c", one), ("a", two)], key=lambda r: -r[1])
    want = {(1, 1): ranked[0], (1, 2): ranked[1], (2, 1): ("c", one)}
    assert got.keys() == want.keys()
    assert all(got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-5 for k, v in want.items())
