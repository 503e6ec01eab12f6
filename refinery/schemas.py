"""Declared schemas of every dataset, in contract column order.

Inputs are read through these schemas rather than inferred, so a file's physical types never change the
logical layout, and the naive fetch clock (``timestamp_ntz`` on disk) is read as a UTC instant.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- market -------------------------------------------------------------------------------------

BAR_FIELDS = [
    ("date", TS), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
    ("dividends", D), ("stock_splits", D), ("symbol", S), ("ingestion_timestamp", TS), ("data_source", S),
]
# One bronze bar row per bar per fetch file.
BRONZE_BARS = _schema(*BAR_FIELDS, ("source_file", S))
# One-minute bars have the bronze layout without the file column.
MINUTE_BARS = _schema(*BAR_FIELDS)
BRONZE_BATCHED = _schema(*BAR_FIELDS, ("source_file", S), ("batch_id", S))

BAR_FILES = _schema(
    ("file_name", S), ("size_bytes", L), ("modified_at", TS),
    ("columns", T.ArrayType(_schema(("name", S), ("type", S)))),
)

PROVIDER_RESPONSES = _schema(
    ("symbol", S), ("requested_at", TS), ("period", S), ("interval", S), ("status", I), ("error", S),
    ("bars", T.ArrayType(_schema(
        ("date", TS), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L), ("dividends", D),
        ("stock_splits", D)))),
)
WATCHLIST = _schema(("symbol", S), ("exchange", S), ("currency", S), ("added_at", TS), ("active", B))

STAGED_BARS = _schema(
    ("trade_date", DT), ("symbol", S), ("open_price", D), ("high_price", D), ("low_price", D),
    ("close_price", D), ("volume", L), ("dividends", D), ("stock_splits", D), ("daily_range", D),
    ("daily_return_pct", D), ("data_source", S), ("ingestion_timestamp", TS), ("transformed_timestamp", TS),
)
STAGED_COLUMNS = [f.name for f in STAGED_BARS.fields]
SILVER_BARS = _schema(*[(f.name, f.dataType) for f in STAGED_BARS.fields], ("silver_timestamp", TS))
SILVER_COLUMNS = [f.name for f in SILVER_BARS.fields]

DAILY_METRIC_COLUMNS = [
    "trade_date", "symbol", "open_price", "high_price", "low_price", "close_price", "volume",
    "daily_range", "daily_return_pct", "typical_price", "notional_value", "price_volatility_ratio",
    "return_per_million_volume", "ma_5_close", "ma_10_close", "ma_10_volume", "gold_timestamp",
]
SYMBOL_SUMMARY_COLUMNS = [
    "symbol", "first_trade_date", "last_trade_date", "total_trading_days", "all_time_low", "all_time_high",
    "avg_close_price", "price_std_dev", "avg_volume", "max_volume", "min_volume", "total_volume",
    "avg_daily_return", "return_volatility", "worst_daily_return", "best_daily_return", "total_return_pct",
    "last_updated",
]

# --- clinical -----------------------------------------------------------------------------------

HUB_MESSAGES = _schema(("seq_no", L), ("hub_partition", I), ("enqueued_at", TS), ("body", T.BinaryType()))

ENVELOPE_COLUMNS = ["hub_partition", "seq_no", "enqueued_at", "resourceType", "resourceId", "timestamp", "payload"]
CLINICAL_EVENTS = _schema(
    ("hub_partition", I), ("seq_no", L), ("enqueued_at", TS), ("resourceType", S), ("resourceId", S),
    ("timestamp", TS), ("payload", S),
)

PATIENT_COLUMNS = [
    "patient_id", "first_name", "last_name", "masked_phone", "birth_date", "gender",
    "ingestion_timestamp", "event_timestamp", "age",
]
SILVER_PATIENTS = _schema(
    ("patient_id", S), ("first_name", S), ("last_name", S), ("masked_phone", S), ("birth_date", DT),
    ("gender", S), ("ingestion_timestamp", TS), ("event_timestamp", TS), ("age", D),
)
OBSERVATION_COLUMNS = ["observation_id", "patient_id", "code", "value", "timestamp"]
RISK_COLUMNS = [
    "patient_id", "age", "gender", "avg_observation_value", "last_observation_time", "risk_stratification",
]
READMISSION_FEATURES = _schema(
    ("encounter_id", S), ("patient_id", S), ("discharged_at", TS), ("length_hours", D), ("gender", S), ("age", D),
    ("prior_stays", L), ("observations", L), ("readmitted_30d", B),
)

# --- search -------------------------------------------------------------------------------------

DOCUMENT_COLUMNS = ["id", "content", "patient_id", "document_type", "clinical_category", "timestamp", "source_table"]
DOCUMENTS = _schema(
    ("id", S), ("content", S), ("patient_id", S), ("document_type", S), ("clinical_category", S),
    ("timestamp", TS), ("source_table", S),
)
NOTE_VECTORS = _schema(
    ("patient_id", S), ("model_version", S), ("embedding", T.ArrayType(T.FloatType())), ("embedded_at", TS),
)
SEARCH_REQUESTS = _schema(
    ("request_id", L), ("query_text", S), ("query_vector", T.ArrayType(T.FloatType())), ("k", I),
    ("filter_category", S), ("filter_patient_id", S), ("time_from", TS), ("time_to", TS), ("requested_at", TS),
)
