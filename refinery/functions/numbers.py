"""Reported precision of aggregated statistics.

Grouped means and deviations depend on the order in which partial sums are combined, so two runs (or
two engines) differ in the last bits.  They are reported rounded to ``REPORT_DIGITS`` decimals, which
makes results repeatable; row-level arithmetic is left unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DIGITS = 6


def reported(c: Column) -> Column:
    """An aggregated statistic at its reported precision."""
    return F.round(c, REPORT_DIGITS)
