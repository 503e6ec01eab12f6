"""Compare a Spark DataFrame with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

# Columns stamped with the time of the run; they cannot agree across engines.
RUN_CLOCK_COLUMNS = {"transformed_timestamp", "silver_timestamp", "gold_timestamp", "last_updated"}

TABLES = [
    "bar_fetches", "bar_files", "minute_bars", "watchlist", "hub_messages", "note_vectors", "search_requests",
    "documents", "benchmark", "pages",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict) and set(v) == {"key", "value"} and isinstance(v["key"], list):
        return tuple(sorted((str(k), _norm(x)) for k, x in zip(v["key"], v["value"])))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(e, tuple) for e in v):
            return tuple(sorted((str(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(all_cols: list[str], rows: list[tuple], columns) -> list:
    idx = [all_cols.index(c) for c in columns]
    out = [tuple(_norm(rec[i]) for i in idx) for rec in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df, ignore=()) -> tuple[list[str], list]:
    cols = [c for c in df.columns if c not in RUN_CLOCK_COLUMNS and c not in ignore]
    rows = []
    for r in df.select(*cols).collect():
        rows.append(tuple(_norm(v) for v in r))
    rows.sort(key=lambda r: tuple((x is None, repr(x)) for x in r))
    return cols, rows


def assert_same(df, sql: str, folder: str, ignore=(), check_columns: bool = True) -> None:
    cols, got = spark_rows(df, ignore)
    all_cols, expected = duckdb_rows(sql, folder)
    if check_columns:
        exp_cols = [c for c in all_cols if c not in RUN_CLOCK_COLUMNS and c not in ignore]
        assert cols == exp_cols, f"columns differ: {cols} vs {exp_cols}"
    want = rows_of(all_cols, expected, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
