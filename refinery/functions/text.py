"""Text expressions: tokenising for the keyword index and fixed-decimal formatting for documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and digits; everything else separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased letter/digit tokens of a text, in order (no stemming, no stop words)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def fixed6(x: Column, missing: str = "N/A") -> Column:
    """A number written with exactly six decimals (half away from zero), or ``missing`` for NULL."""
    return F.coalesce(x.try_cast("decimal(38,6)").cast("string"), F.lit(missing))
