"""Time-zone independent day arithmetic on UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F, types as T

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.date(1970, 1, 1)


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a TIMESTAMP instant, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def day_number(day: dt.date) -> int:
    return (day - _EPOCH).days


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the Python and session time zones."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())
