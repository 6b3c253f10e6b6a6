"""Time-key and time-zone expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts) -> Column:
    """Start of the full hour that holds ``ts``."""
    return F.date_trunc("HOUR", _c(ts)).cast("timestamp_ntz")


def date_key(ts="timestamp") -> Column:
    """Integer yyyyMMdd of a timestamp or date."""
    t = _c(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def time_key(ts="timestamp") -> Column:
    """Minutes since midnight: hour x 60 + minute."""
    t = _c(ts)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def local_to_utc(local_ts, tz) -> Column:
    """Wall-clock time in zone ``tz`` to UTC, as timestamp without zone.

    In a repeated hour this takes the earlier (summer) offset; a time in the
    skipped spring hour moves forward by the gap.
    """
    return F.convert_timezone(_c(tz), F.lit("UTC"), _c(local_ts))


def utc_to_local(utc_ts, tz) -> Column:
    return F.convert_timezone(F.lit("UTC"), _c(tz), _c(utc_ts))


def is_repeated_local_hour(local_ts, tz) -> Column:
    """True when the wall-clock time occurs twice in ``tz`` (autumn clock change)."""
    first = local_to_utc(local_ts, tz)
    return utc_to_local(first + F.expr("INTERVAL 1 HOUR"), tz) == _c(local_ts)


def parse_iso_utc(text) -> Column:
    """Parse ``yyyy-MM-ddTHH:mmZ`` style text as a UTC timestamp without zone."""
    t = _c(text)
    return F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mmX")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).cast("timestamp_ntz")
