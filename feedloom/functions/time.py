"""Timestamp parsing and UTC calendar arithmetic that ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """The instant an ISO-8601 text names, or null when the text is not one.

    The shape check comes first so that bare dates or other formats that Spark's
    lenient cast would accept are still rejected; ``try_to_timestamp`` then turns
    impossible values such as a 30th of February into null.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def millis_between(start, end) -> Column:
    """``end - start`` in whole milliseconds, rounded down."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1000)).cast("long")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double."""
    return ((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)).cast("double")
