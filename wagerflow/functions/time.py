"""UTC time helpers.

Every window in the jobs is relative to a report time ``as_of`` rather than the
wall clock, so reruns and backfills are reproducible. Calendar truncations are
computed from epoch microseconds, which keeps them in UTC whatever the session
time zone is, and keeps them inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
}
_DAY_MICROS = 86_400_000_000


def to_utc(value: str | dt.datetime | None) -> dt.datetime:
    """Normalise a report time to an aware UTC datetime.

    Strings are ISO date-times; naive values are taken to be UTC. ``None``
    means now.
    """
    if value is None:
        return dt.datetime.now(UTC)
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value: str | dt.datetime | None) -> Column:
    """A timestamp literal for a report time, exact to the microsecond."""
    return F.timestamp_micros(F.lit(epoch_micros(to_utc(value))))


def epoch_micros(value: dt.datetime) -> int:
    delta = to_utc(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def epoch_seconds(value: dt.datetime) -> int:
    """Whole epoch seconds, truncated towards zero like ``int(ts.timestamp())``."""
    micros = epoch_micros(value)
    return int(micros / 1_000_000) if micros < 0 else micros // 1_000_000


def as_interval(
    interval: dt.timedelta | None = None,
    *,
    days: float = 0,
    hours: float = 0,
    minutes: float = 0,
) -> dt.timedelta:
    if interval is not None:
        return interval
    return dt.timedelta(days=days, hours=hours, minutes=minutes)


def _floor(ts: Column, unit_micros: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def utc_second(ts: Column) -> Column:
    return _floor(ts, _MICROS["second"])


def utc_minute(ts: Column) -> Column:
    return _floor(ts, _MICROS["minute"])


def utc_hour(ts: Column) -> Column:
    return _floor(ts, _MICROS["hour"])


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(_DAY_MICROS))) / F.lit(_DAY_MICROS)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week(ts: Column) -> Column:
    """Monday that starts the UTC week of ``ts`` (1970-01-01 was a Thursday)."""
    day = utc_day_number(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def utc_month(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


TIMEFRAMES = {
    "raw": lambda ts: ts,
    "time": utc_second,
    "hour": utc_hour,
    "date": utc_date,
    "week": utc_week,
    "month": utc_month,
}
