"""Time conversions that give the same answer whatever the session time zone is.

Spark renders and parses zone-less values in the session zone.  These helpers work on the instant's
microseconds instead, so a job's output does not depend on how the caller configured the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# ISO 8601 instant: date and time joined by 'T' or a space, optional fraction, optional 'Z' or ±hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_NO_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts, tz: str) -> Column:
    """Wall-clock microseconds since the epoch of instant ``ts`` in zone ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts, tz: str) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / MICROS_PER_DAY).cast("int"))


def utc_date(ts) -> Column:
    """Calendar date of instant ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def local_wall_to_instant(wall_micros, tz: str) -> Column:
    """The instant at which zone ``tz`` shows the wall-clock time ``wall_micros`` (microseconds)."""
    return F.to_utc_timestamp(F.timestamp_micros(_col(wall_micros)), tz)


def parse_iso_instant(text) -> Column:
    """Parse an ISO 8601 instant; text without a zone is UTC; any other text gives NULL.

    The input is referenced once, so the expression stays cheap when the optimizer copies it into a
    pushed-down filter.
    """
    whole = F.regexp_extract(_col(text), ISO_INSTANT, 0)  # '' unless the text is an ISO instant
    zoned = F.regexp_replace(whole, _NO_ZONE, "$0Z")
    return F.try_to_timestamp(zoned)
