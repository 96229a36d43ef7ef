"""Epoch-millisecond time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
# Epoch milliseconds a TIMESTAMP (microseconds in a 64-bit long) can hold.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant (millisecond precision kept).

    A value beyond the TIMESTAMP range gives null instead of failing the job.
    """
    ms = _col(ms)
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def minute_floor_millis(ms: Column | str) -> Column:
    """Start of the UTC minute holding ``ms``, in epoch milliseconds.

    ``ms - pmod(ms, 60000)`` floors correctly for times before 1970 as well.
    """
    ms = _col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(MINUTE_MS)))


def minute_start(ms: Column | str) -> Column:
    """Start of the UTC minute holding ``ms`` as a TIMESTAMP."""
    return millis_to_timestamp(minute_floor_millis(ms))


DAY_MS = 86_400_000


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds, whatever the session zone.

    A value whose day number does not fit a DATE gives null instead of
    failing the job.
    """
    days = F.floor(_col(ms) / F.lit(DAY_MS)).try_cast("int")
    return F.date_from_unix_date(days)


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a TIMESTAMP, whatever the session zone."""
    ms = F.unix_millis(_col(ts))
    return millis_to_timestamp(F.try_subtract(ms, F.pmod(ms, F.lit(HOUR_MS))))
