"""Reference SQL (DuckDB dialect) stating what the market queries return, used by the tests to check the
Spark jobs.  The raw tables are expected as views named after them (``bar_fetches``, ``bar_files``,
``watchlist``, ``minute_bars``).  Run-time stamps are ``current_timestamp`` and are not compared.

NaN is tested through the value's text: DuckDB may fold ``isnan`` to false from Parquet min/max
statistics, which leave NaN out.
"""

# Staged bars: NaN prices as NULL, New York trade date, upper-case symbol, defaults and derived columns.
_STAGED = """
staged AS (
  SELECT
    CAST(timezone('America/New_York', date) AS DATE) AS trade_date,
    upper(symbol) AS symbol,
    CAST(CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open END AS DOUBLE) AS open_price,
    CAST(CASE WHEN CAST(high AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high END AS DOUBLE) AS high_price,
    CAST(CASE WHEN CAST(low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low END AS DOUBLE) AS low_price,
    CAST(CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END AS DOUBLE) AS close_price,
    CAST(volume AS BIGINT) AS volume,
    coalesce(CAST(dividends AS DOUBLE), 0.0) AS dividends,
    coalesce(CAST(stock_splits AS DOUBLE), 0.0) AS stock_splits,
    data_source,
    ingestion_timestamp
  FROM bar_fetches
),
staged_bars AS (
  SELECT trade_date, symbol, open_price, high_price, low_price, close_price, volume, dividends,
         stock_splits,
         high_price - low_price AS daily_range,
         (close_price - open_price) / nullif(open_price, 0) * 100 AS daily_return_pct,
         data_source, ingestion_timestamp, current_timestamp AS transformed_timestamp
  FROM staged
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND open_price IS NOT NULL
    AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
    AND volume IS NOT NULL
)"""

_STAGED_COLS = """trade_date, symbol, open_price, high_price, low_price, close_price, volume, dividends,
  stock_splits, daily_range, daily_return_pct, data_source, ingestion_timestamp, transformed_timestamp"""

# Latest fetch per (symbol, trade_date); ties broken by the remaining staged columns, descending.
_LATEST = f"""{_STAGED},
latest AS (
  SELECT {_STAGED_COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trade_date
      ORDER BY ingestion_timestamp DESC, open_price DESC, high_price DESC, low_price DESC,
               close_price DESC, volume DESC, dividends DESC, stock_splits DESC, daily_range DESC,
               daily_return_pct DESC NULLS LAST, data_source DESC NULLS LAST) AS rn
    FROM staged_bars) WHERE rn = 1
)"""

_SILVER = f"""{_LATEST},
silver AS (
  SELECT {_STAGED_COLS}, current_timestamp AS silver_timestamp
  FROM latest
  WHERE high_price >= low_price AND open_price > 0 AND close_price > 0 AND volume >= 0
)"""

BAR_STAGING_SQL = f"WITH {_STAGED} SELECT {_STAGED_COLS} FROM staged_bars"

BAR_LATEST_FETCH_SQL = f"WITH {_LATEST} SELECT * FROM latest"

SILVER_BARS_SQL = f"WITH {_SILVER} SELECT * FROM silver"

DAILY_BAR_METRICS_SQL = f"""WITH {_SILVER}
SELECT trade_date, symbol, open_price, high_price, low_price, close_price, volume, daily_range,
  daily_return_pct,
  (high_price + low_price + close_price) / 3 AS typical_price,
  (high_price + low_price + close_price) / 3 * volume AS notional_value,
  (high_price - low_price) / nullif(close_price, 0) AS price_volatility_ratio,
  CASE WHEN volume > 0 THEN daily_return_pct / volume * 1000000 END AS return_per_million_volume,
  round(avg(close_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 6) AS ma_5_close,
  round(avg(close_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 6) AS ma_10_close,
  round(avg(volume) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 6) AS ma_10_volume,
  current_timestamp AS gold_timestamp
FROM silver"""

SYMBOL_SUMMARY_SQL = f"""WITH {_SILVER}
SELECT symbol,
  min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
  CAST(count(*) AS BIGINT) AS total_trading_days,
  min(low_price) AS all_time_low, max(high_price) AS all_time_high,
  round(avg(close_price), 6) AS avg_close_price, round(stddev_pop(close_price), 6) AS price_std_dev,
  round(avg(volume), 6) AS avg_volume, max(volume) AS max_volume, min(volume) AS min_volume,
  CAST(sum(volume) AS BIGINT) AS total_volume,
  round(avg(daily_return_pct), 6) AS avg_daily_return, round(stddev_pop(daily_return_pct), 6) AS return_volatility,
  min(daily_return_pct) AS worst_daily_return, max(daily_return_pct) AS best_daily_return,
  (max(close_price) - min(open_price)) / nullif(min(open_price), 0) * 100 AS total_return_pct,
  current_timestamp AS last_updated
FROM silver GROUP BY symbol ORDER BY symbol"""

SILVER_NULL_ASSERTION_SQL = f"""WITH {_SILVER}
SELECT * FROM silver
WHERE trade_date IS NULL OR symbol IS NULL OR open_price IS NULL OR high_price IS NULL
   OR low_price IS NULL OR close_price IS NULL OR volume IS NULL"""

SILVER_RULE_ASSERTION_SQL = f"""WITH {_SILVER}
SELECT * FROM silver
WHERE high_price < low_price OR open_price <= 0 OR close_price <= 0 OR volume < 0"""

SYMBOL_FRESHNESS_SQL = f"""WITH {_SILVER}
SELECT symbol, max(trade_date) AS latest_trade_date,
  CAST(DATE '2024-02-01' - max(trade_date) AS BIGINT) AS days_since_last_trade
FROM silver GROUP BY symbol
HAVING DATE '2024-02-01' - max(trade_date) > 7"""

BAR_PREVIEW_SQL = f"WITH {_SILVER} SELECT * FROM silver ORDER BY symbol, trade_date LIMIT 3"

LAYER_ROW_COUNTS_SQL = f"""WITH {_SILVER}
SELECT 'stg_stock_data' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM staged_bars
UNION ALL SELECT 'silver_stock_data', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_daily_metrics', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold_symbol_summary', CAST(count(DISTINCT symbol) AS BIGINT) FROM silver"""

BAR_PERIOD_WINDOW_SQL = f"""WITH {_SILVER}
SELECT * FROM silver WHERE trade_date > DATE '2024-01-01' AND trade_date <= DATE '2024-02-01'"""

CALENDAR_MOVING_AVERAGES_SQL = f"""WITH {_SILVER}
SELECT symbol, trade_date, close_price,
  round(avg(close_price) OVER w7, 6) AS ma_7d_close, CAST(count(*) OVER w7 AS BIGINT) AS rows_7d,
  round(avg(close_price) OVER w30, 6) AS ma_30d_close, CAST(count(*) OVER w30 AS BIGINT) AS rows_30d
FROM silver
WINDOW w7 AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""

BAR_RETURN_ANOMALIES_SQL = f"""WITH {_SILVER},
scored AS (
  SELECT symbol, trade_date, daily_return_pct,
    count(*) OVER w AS n,
    avg(daily_return_pct) OVER w AS trailing_mean,
    stddev_pop(daily_return_pct) OVER w AS trailing_std
  FROM silver
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trade_date, daily_return_pct, round(trailing_mean, 6) AS trailing_mean,
  round(trailing_std, 6) AS trailing_std, round((daily_return_pct - trailing_mean) / trailing_std, 6) AS z_score
FROM scored
WHERE n >= 20 AND trailing_std > 0 AND abs((daily_return_pct - trailing_mean) / trailing_std) > 3"""

SYMBOL_INTEGRITY_SQL = f"""WITH {_SILVER}
SELECT DISTINCT symbol, 'not_listed' AS issue FROM silver
WHERE symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
UNION ALL
SELECT DISTINCT symbol, 'never_fetched' FROM watchlist
WHERE active AND symbol NOT IN (SELECT symbol FROM silver)"""

# --- bronze audit ---------------------------------------------------------------------------------

_FILE_COUNTS = """
names AS (
  SELECT file_name, size_bytes, columns,
         list_transform(columns, lambda c: c.name) AS names
  FROM bar_files
),
counts AS (
  SELECT source_file AS file_name, count(*) AS total_rows,
    count(*) FILTER (WHERE open IS NULL OR CAST(open AS VARCHAR) IN ('nan', '-nan')) AS n_open,
    count(*) FILTER (WHERE high IS NULL OR CAST(high AS VARCHAR) IN ('nan', '-nan')) AS n_high,
    count(*) FILTER (WHERE low IS NULL OR CAST(low AS VARCHAR) IN ('nan', '-nan')) AS n_low,
    count(*) FILTER (WHERE close IS NULL OR CAST(close AS VARCHAR) IN ('nan', '-nan')) AS n_close,
    count(*) FILTER (WHERE volume IS NULL) AS n_volume,
    count(*) FILTER (WHERE symbol IS NULL) AS n_symbol,
    count(*) FILTER (WHERE date IS NULL) AS n_date,
    count(*) FILTER (WHERE high < low AND NOT CAST(high AS VARCHAR) IN ('nan', '-nan') AND NOT CAST(low AS VARCHAR) IN ('nan', '-nan')) AS v_hl,
    count(*) FILTER (WHERE open < 0 AND NOT CAST(open AS VARCHAR) IN ('nan', '-nan')) AS v_open,
    count(*) FILTER (WHERE high < 0 AND NOT CAST(high AS VARCHAR) IN ('nan', '-nan')) AS v_high,
    count(*) FILTER (WHERE low < 0 AND NOT CAST(low AS VARCHAR) IN ('nan', '-nan')) AS v_low,
    count(*) FILTER (WHERE close < 0 AND NOT CAST(close AS VARCHAR) IN ('nan', '-nan')) AS v_close
  FROM bar_fetches GROUP BY source_file
),
f AS (
  SELECT n.file_name, n.size_bytes, n.columns, n.names,
    coalesce(c.total_rows, 0) AS total_rows,
    coalesce(n_open, 0) AS n_open, coalesce(n_high, 0) AS n_high, coalesce(n_low, 0) AS n_low,
    coalesce(n_close, 0) AS n_close, coalesce(n_volume, 0) AS n_volume,
    coalesce(n_symbol, 0) AS n_symbol, coalesce(n_date, 0) AS n_date,
    coalesce(v_hl, 0) AS v_hl, coalesce(v_open, 0) AS v_open, coalesce(v_high, 0) AS v_high,
    coalesce(v_low, 0) AS v_low, coalesce(v_close, 0) AS v_close
  FROM names n LEFT JOIN counts c USING (file_name)
),
checks AS (
  SELECT *,
    list_filter(['open', 'high', 'low', 'close', 'volume', 'symbol', 'date'], lambda x:
      NOT list_contains(names, x)
      OR (x = 'open' AND n_open > 0) OR (x = 'high' AND n_high > 0) OR (x = 'low' AND n_low > 0)
      OR (x = 'close' AND n_close > 0) OR (x = 'volume' AND n_volume > 0)
      OR (x = 'symbol' AND n_symbol > 0) OR (x = 'date' AND n_date > 0)) AS failed_columns,
    list_filter(['open', 'high', 'low', 'close', 'volume'], lambda x:
      list_contains(names, x) AND NOT list_contains(
        CASE WHEN x = 'volume' THEN ['int64', 'int32', 'double', 'float'] ELSE ['double', 'float'] END,
        list_filter(columns, lambda c: c.name = x)[1].type)) AS mismatched_columns,
    list_filter([
      CASE WHEN list_contains(names, 'high') AND list_contains(names, 'low') AND v_hl > 0
           THEN CAST(v_hl AS VARCHAR) || ' rows where High < Low' END,
      CASE WHEN list_contains(names, 'open') AND v_open > 0 THEN CAST(v_open AS VARCHAR) || ' rows with negative open' END,
      CASE WHEN list_contains(names, 'high') AND v_high > 0 THEN CAST(v_high AS VARCHAR) || ' rows with negative high' END,
      CASE WHEN list_contains(names, 'low') AND v_low > 0 THEN CAST(v_low AS VARCHAR) || ' rows with negative low' END,
      CASE WHEN list_contains(names, 'close') AND v_close > 0 THEN CAST(v_close AS VARCHAR) || ' rows with negative close' END
    ], lambda m: m IS NOT NULL) AS violations
  FROM f
)"""

BAR_FILE_NULL_CHECK_SQL = f"""WITH {_FILE_COUNTS}
SELECT file_name, CAST(total_rows AS BIGINT) AS total_rows,
  map_from_entries(list_filter([
    {{'k': 'open', 'v': CAST(n_open AS BIGINT)}}, {{'k': 'high', 'v': CAST(n_high AS BIGINT)}},
    {{'k': 'low', 'v': CAST(n_low AS BIGINT)}}, {{'k': 'close', 'v': CAST(n_close AS BIGINT)}},
    {{'k': 'volume', 'v': CAST(n_volume AS BIGINT)}}, {{'k': 'symbol', 'v': CAST(n_symbol AS BIGINT)}},
    {{'k': 'date', 'v': CAST(n_date AS BIGINT)}}], lambda e: list_contains(names, e.k))) AS null_counts,
  failed_columns, len(failed_columns) > 0 AS has_nulls
FROM checks WHERE columns IS NOT NULL"""

BAR_FILE_TYPE_CHECK_SQL = f"""WITH {_FILE_COUNTS}
SELECT file_name, mismatched_columns,
  list_transform(mismatched_columns, lambda x: list_filter(columns, lambda c: c.name = x)[1].type) AS actual_types,
  len(mismatched_columns) > 0 AS has_mismatches
FROM checks WHERE columns IS NOT NULL"""

BAR_FILE_RANGE_CHECK_SQL = f"""WITH {_FILE_COUNTS}
SELECT file_name, violations, len(violations) > 0 AS has_violations
FROM checks WHERE columns IS NOT NULL"""

_VERDICTS = f"""{_FILE_COUNTS},
verdicts AS (
  SELECT file_name,
    CASE WHEN columns IS NOT NULL THEN CAST(total_rows AS BIGINT) END AS total_rows,
    CASE WHEN columns IS NOT NULL THEN len(failed_columns) = 0 END AS null_check_passed,
    CASE WHEN columns IS NOT NULL THEN len(mismatched_columns) = 0 END AS type_check_passed,
    CASE WHEN columns IS NOT NULL THEN len(violations) = 0 END AS range_check_passed,
    coalesce(columns IS NOT NULL AND len(failed_columns) = 0 AND len(mismatched_columns) = 0
             AND len(violations) = 0, false) AS all_checks_passed,
    CASE WHEN columns IS NULL THEN CASE WHEN size_bytes = 0 THEN 'unreadable: file is empty (0 bytes)'
                                        ELSE 'unreadable: not a Parquet file' END END AS error
  FROM checks
)"""

BAR_FILE_VERDICTS_SQL = f"WITH {_VERDICTS} SELECT * FROM verdicts"

BRONZE_AUDIT_SUMMARY_SQL = f"""WITH {_VERDICTS}
SELECT CAST(count(*) AS BIGINT) AS total_files,
  CAST(count(*) FILTER (WHERE all_checks_passed) AS BIGINT) AS valid_files,
  CAST(count(*) FILTER (WHERE NOT all_checks_passed) AS BIGINT) AS invalid_files
FROM verdicts"""

BRONZE_PROMOTION_SQL = f"""WITH {_VERDICTS}
SELECT b.* FROM bar_fetches b
WHERE b.source_file IN (SELECT file_name FROM verdicts WHERE all_checks_passed)"""

LAYER_FILE_PROFILE_SQL = """
SELECT f.file_name, f.size_bytes, f.columns IS NOT NULL AS readable,
  CASE WHEN f.columns IS NOT NULL THEN CAST(coalesce(c.n, 0) AS BIGINT) END AS row_count,
  CASE WHEN f.columns IS NOT NULL THEN CAST(len(f.columns) AS INTEGER) END AS column_count,
  CASE WHEN f.columns IS NOT NULL THEN list_transform(f.columns, lambda x: x.name) END AS column_names
FROM bar_files f
LEFT JOIN (SELECT source_file, count(*) AS n FROM bar_fetches GROUP BY source_file) c
  ON c.source_file = f.file_name"""

BRONZE_BAR_SCAN_SQL = """
SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits, b.symbol,
  b.ingestion_timestamp, b.data_source, b.source_file
FROM bar_fetches b WHERE b.source_file IN (SELECT file_name FROM bar_files)"""

BRONZE_BAR_APPEND_SQL = """
SELECT *, regexp_replace(source_file, '\\.parquet$', '') AS batch_id FROM bar_fetches"""

SILVER_BAR_UPSERT_SQL = SILVER_BARS_SQL

MARKET_REFRESH_SQL = f"""WITH {_VERDICTS}, {_SILVER},
nulls AS (
  SELECT count(*) AS n FROM silver
  WHERE trade_date IS NULL OR symbol IS NULL OR open_price IS NULL OR high_price IS NULL
     OR low_price IS NULL OR close_price IS NULL OR volume IS NULL),
rules AS (
  SELECT count(*) AS n FROM silver
  WHERE high_price < low_price OR open_price <= 0 OR close_price <= 0 OR volume < 0),
stale AS (
  SELECT count(*) AS n FROM (SELECT symbol FROM silver GROUP BY symbol
                             HAVING DATE '2024-02-01' - max(trade_date) > 7))
SELECT 'total_files' AS item, CAST(count(*) AS BIGINT) AS value FROM verdicts
UNION ALL SELECT 'valid_files', count(*) FILTER (WHERE all_checks_passed) FROM verdicts
UNION ALL SELECT 'invalid_files', count(*) FILTER (WHERE NOT all_checks_passed) FROM verdicts
UNION ALL SELECT 'stg_stock_data', count(*) FROM staged_bars
UNION ALL SELECT 'silver_stock_data', count(*) FROM silver
UNION ALL SELECT 'gold_daily_metrics', count(*) FROM silver
UNION ALL SELECT 'gold_symbol_summary', count(DISTINCT symbol) FROM silver
UNION ALL SELECT 'null_violations', n FROM nulls
UNION ALL SELECT 'rule_violations', n FROM rules
UNION ALL SELECT 'stale_symbols', n FROM stale
UNION ALL SELECT 'ok', CASE WHEN (SELECT n FROM nulls) + (SELECT n FROM rules) + (SELECT n FROM stale) = 0
                       THEN 1 ELSE 0 END"""

MINUTE_BAR_RESAMPLE_SQL = """
WITH clean AS (
  SELECT date, upper(symbol) AS symbol,
    CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
    CASE WHEN CAST(high AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
    CASE WHEN CAST(low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
    CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
    volume, dividends, stock_splits, ingestion_timestamp, data_source
  FROM minute_bars
),
ok AS (SELECT * FROM clean WHERE date IS NOT NULL AND symbol IS NOT NULL AND open IS NOT NULL
        AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ingestion_timestamp DESC,
      open DESC, high DESC, low DESC, close DESC, volume DESC, dividends DESC NULLS LAST,
      stock_splits DESC NULLS LAST, data_source DESC NULLS LAST) AS rn FROM ok) WHERE rn = 1
),
b AS (SELECT *, timezone('America/New_York', CAST(CAST(timezone('America/New_York', date) AS DATE) AS TIMESTAMP))
        AS bucket_start FROM latest)
SELECT symbol, bucket_start, arg_min(open, date) AS open_price, max(high) AS high_price, min(low) AS low_price,
  arg_max(close, date) AS close_price, CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS minutes
FROM b GROUP BY symbol, bucket_start"""

FETCH_REVISIONS_SQL = f"""WITH {_STAGED},
per_day AS (
  SELECT symbol, trade_date, count(DISTINCT ingestion_timestamp) AS fetches,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS versions,
    (max(close_price) - min(close_price)) / nullif(min(close_price), 0) AS rev
  FROM staged_bars GROUP BY symbol, trade_date
)
SELECT symbol, CAST(count(*) AS BIGINT) AS trading_days,
  CAST(count(*) FILTER (WHERE fetches > 1) AS BIGINT) AS refetched_days,
  CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS revised_days,
  max(rev) * 100 AS max_close_revision_pct
FROM per_day GROUP BY symbol"""

WATCHLIST_COVERAGE_SQL = f"""WITH {_SILVER},
gaps AS (SELECT symbol, trade_date, trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap
         FROM silver),
cover AS (SELECT symbol, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
            count(*) AS trading_days, max(gap) AS longest_gap_days FROM gaps GROUP BY symbol)
SELECT w.symbol, w.active, c.first_trade_date, c.last_trade_date,
  CAST(coalesce(c.trading_days, 0) AS BIGINT) AS trading_days, CAST(c.longest_gap_days AS BIGINT) AS longest_gap_days
FROM watchlist w LEFT JOIN cover c ON c.symbol = w.symbol"""

BAR_LAYOUT_DRIFT_SQL = """
WITH entry AS (
  SELECT file_name, c.name AS name, c.type AS type, row_number() OVER (PARTITION BY file_name, c.name ORDER BY place) AS nth
  FROM (SELECT file_name, unnest(columns) AS c, generate_subscripts(columns, 1) AS place FROM bar_files)
  WHERE c.name IS NOT NULL
), found AS (
  SELECT file_name, CASE WHEN name = 'Date' AND NOT bool_or(name = 'date') OVER (PARTITION BY file_name) THEN 'date' ELSE name END AS name, type
  FROM entry WHERE nth = 1
), declared(name, accepted) AS (
  VALUES ('date', '(timestamp|date).*'), ('open', 'double|float'), ('high', 'double|float'), ('low', 'double|float'),
         ('close', 'double|float'), ('dividends', 'double|float'), ('stock_splits', 'double|float'),
         ('volume', 'int64|int32|double|float'), ('symbol', '(large_)?string'), ('data_source', '(large_)?string'),
         ('ingestion_timestamp', 'timestamp.*')
)
SELECT b.file_name, d.name AS column_name, CASE WHEN f.name IS NULL THEN 'missing' ELSE 'wrong_type' END AS issue, f.type AS actual_type
FROM bar_files b CROSS JOIN declared d LEFT JOIN found f ON f.file_name = b.file_name AND f.name = d.name
WHERE b.columns IS NOT NULL AND NOT coalesce(regexp_full_match(f.type, d.accepted), false)
UNION ALL
SELECT file_name, name, 'unexpected', type FROM found WHERE name NOT IN (SELECT name FROM declared)"""
