"""Sources and sinks: folder listing with footer schemas, mixed-schema bronze reads, outbound batches."""

import glob
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from refinery.sources.listing import list_files, read_bronze_folder

NY = "America/New_York"


def _bars(date_name="date", unit="us", price=pa.float64(), vol=pa.int64(), with_div=True):
    # Made-up bars for the test: two days of one symbol.
    cols = {
        date_name: pa.array([pd.Timestamp("2024-01-02", tz=NY), pd.Timestamp("2024-01-03", tz=NY)],
                            pa.timestamp(unit, tz=NY)),
        "open": pa.array([1.5, 2.5], price), "high": pa.array([2, 3], price), "low": pa.array([1, 2], price),
        "close": pa.array([1.75, 2.25], price), "volume": pa.array([5, 6], vol),
    }
    if with_div:
        cols["dividends"] = pa.array([0.0, 0.0])
        cols["stock_splits"] = pa.array([0.0, 0.0])
    cols["symbol"] = pa.array(["aaa", "aaa"])
    cols["ingestion_timestamp"] = pa.array([pd.Timestamp("2024-01-05 10:00")] * 2, pa.timestamp(unit))
    cols["data_source"] = pa.array(["feed"] * 2)
    return pa.table(cols)


@pytest.fixture(scope="module")
def bronze_folder(tmp_path_factory):
    d = tmp_path_factory.mktemp("bronze")
    pq.write_table(_bars(), d / "clean.parquet")
    pq.write_table(_bars(date_name="Date"), d / "old_date.parquet")
    pq.write_table(_bars(price=pa.float32(), vol=pa.float64()), d / "float.parquet")
    pq.write_table(_bars(unit="ns"), d / "nanos.parquet", coerce_timestamps=None)
    odd = _bars(unit="ns", vol=pa.float64())
    odd = odd.set_column(5, "volume", pa.array([float("nan"), 6.0])).set_column(1, "open", pa.array(["1.5", "n/a"]))
    pq.write_table(odd, d / "nanos_odd.parquet", coerce_timestamps=None)
    pq.write_table(_bars(with_div=False), d / "nodiv.parquet")
    pq.write_table(_bars(price=pa.int64()), d / "intopen.parquet")
    (d / "empty.parquet").write_bytes(b"")
    (d / "junk.parquet").write_text("not parquet")  # made-up corrupt file
    return str(d)


def test_listing_reads_footers(spark, bronze_folder):
    rows = {r["file_name"]: r for r in list_files(spark, bronze_folder).collect()}
    assert len(rows) == 9
    assert rows["empty.parquet"]["columns"] is None and rows["junk.parquet"]["columns"] is None
    types = {c["name"]: c["type"] for c in rows["nanos.parquet"]["columns"]}
    assert types["date"] == "timestamp[ns, tz=America/New_York]"
    assert [c["name"] for c in rows["old_date.parquet"]["columns"]][0] == "Date"


def test_mixed_schemas_read_into_one_layout(spark, bronze_folder):
    df = read_bronze_folder(spark, bronze_folder)
    assert df.count() == 14
    odd = df.filter("source_file = 'nanos_odd.parquet'")
    assert {(r["open"], r["volume"]) for r in odd.collect()} == {(1.5, None), (None, 6)}
    assert odd.select("date", "ingestion_timestamp").exceptAll(df.filter("source_file = 'clean.parquet'").select("date", "ingestion_timestamp")).isEmpty()
    per_file = {}
    for r in df.filter("source_file <> 'nanos_odd.parquet'").collect():
        per_file.setdefault(r["source_file"], set()).add((r["date"], r["ingestion_timestamp"], r["volume"]))
    assert len({frozenset(v) for v in per_file.values()}) == 1  # every layout gives the same instants
    nodiv = df.filter("source_file = 'nodiv.parquet'").first()
    assert nodiv["dividends"] is None


def test_provider_is_asked_once_per_symbol(spark, tmp_path, scratch):
    """Made-up provider that notes each call; reading the results again and again must not ask it again."""
    import datetime as dt

    from refinery.sources.ingest import ingest

    calls = str(tmp_path)

    def fetch(symbol, period, interval):
        import uuid

        with open(f"{calls}/{uuid.uuid4().hex}", "w") as f:
            f.write(symbol)
        if symbol == "BAD":
            raise ConnectionError("no answer")
        return pd.DataFrame({"Date": [pd.Timestamp("2024-01-02", tz=NY)], "Open": [1.0], "High": [2.0], "Low": [1.0], "Close": [1.5], "Volume": [5]})

    watchlist = spark.createDataFrame([("AAA", True), ("BBB", True), ("BAD", True), ("AAA", True)], "symbol string, active boolean")
    bronze, status = ingest(watchlist, fetch, f"{scratch}/bronze", dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc))
    spark.catalog.clearCache()
    for _ in range(2):
        assert bronze.count() == 2
        assert {r["symbol"]: r["rows_fetched"] for r in status.collect()} == {"AAA": 1, "BBB": 1, "BAD": 0}
    assert sorted(open(f).read() for f in glob.glob(f"{calls}/*")) == ["AAA", "BAD", "BBB"]
