"""Column expressions on texts, evaluated inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that part words: space and \t \n \v \f \r.
BLANK = r"\x20\x09-\x0D"


def word_array(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANK}]+"), "")


def word_count(text: Column) -> Column:
    """The number of words of a text as bigint; 0 for NULL."""
    return F.size(word_array(text)).cast("long")
