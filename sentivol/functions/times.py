"""Time parsing column builders.  All of them assume a UTC session (``runtime.prepare``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that is still a four-digit year: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECOND = 253402300799

_DATE = r"\A\d{4}-\d{2}-\d{2}"
_DATETIME = _DATE + r"[ T]\d{2}:\d{2}:\d{2}(\+00:00)?"


def epoch_to_timestamp(c: Column) -> Column:
    """Epoch seconds to a UTC timestamp; null, negative or past-year-9999 values become null."""
    ok = c.isNotNull() & (c >= 0) & (c <= MAX_EPOCH_SECOND)
    return F.when(ok, F.timestamp_seconds(c))


def parse_utc_datetime(c: Column) -> Column:
    """Strict text to timestamp.

    Accepts ``yyyy-MM-dd HH:mm:ss``, the same with ``T`` in place of the space,
    either with a trailing ``+00:00``, and ``yyyy-MM-dd`` (midnight).  Other
    text, impossible calendar values and nulls give null.
    """
    full = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return (
        F.when(c.rlike(_DATETIME + r"\z"),
               F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(c.rlike(_DATE + r"\z"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    )


def strict_date(c: Column) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` and a real calendar day, as a date; else null."""
    return F.when(c.rlike(_DATE + r"\z"), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the (UTC) session time zone."""
    return F.to_date(ts)


def epoch_day_seconds(day: Column) -> Column:
    """A date as epoch seconds at UTC midnight."""
    return F.unix_date(day).cast("long") * F.lit(86400)
