"""Column expressions of the market models: casts, derived prices, returns and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c) -> Column:
    """A double with NaN turned into NULL, so NaN prices count as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def daily_range(high, low) -> Column:
    """High minus low."""
    return high - low


def open_to_close_pct(open_, close) -> Column:
    """(close - open) / open * 100; NULL when the open is zero or missing."""
    return F.try_divide(close - open_, open_) * F.lit(100.0)


def typical_price(high, low, close) -> Column:
    """(high + low + close) / 3."""
    return (high + low + close) / F.lit(3.0)


def volatility_ratio(high, low, close) -> Column:
    """(high - low) / close; NULL for a zero close."""
    return F.try_divide(high - low, close)


def return_per_million_volume(return_pct, volume) -> Column:
    """Return per million shares; NULL unless volume is positive."""
    return F.when(volume > 0, return_pct / volume * F.lit(1_000_000.0))
