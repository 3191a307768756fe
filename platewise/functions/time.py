"""Time-zone aware day and clock columns.

Stored times are instants.  A subject's day is the calendar date of an instant
on the subject's wall clock, so it follows that zone's clock changes.  The
conversions go through epoch microseconds and ``convert_timezone`` from UTC,
so they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.constants import DEFAULT_ZONE


def zone_or_default(zone: Column) -> Column:
    return F.coalesce(zone, F.lit(DEFAULT_ZONE))


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """The instant ``ts`` as UTC wall-clock time, built from epoch microseconds (no session zone)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def wall_clock(ts: Column, zone: Column) -> Column:
    """The instant ``ts`` as local wall-clock time (``timestamp_ntz``) in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(ts))


def local_date(ts: Column, zone: Column) -> Column:
    return F.to_date(wall_clock(ts, zone))


def instant_from_wall_clock(local: Column, zone: Column) -> Column:
    """The instant at which the clock in ``zone`` shows ``local`` (a ``timestamp_ntz``)."""
    utc = F.convert_timezone(zone, F.lit("UTC"), local)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), utc))


def week_start(day: Column) -> Column:
    """Monday of the Monday-to-Sunday week containing ``day``."""
    return F.trunc(day, "week")


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours between two instants (may be negative)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_instant(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def instant_bounds(start, end) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants that enclose every local day in [start, end] in any zone.

    Used as a coarse filter that Parquet can push down before the exact local-day filter.
    """
    lo = utc_instant(as_date(start) - dt.timedelta(days=2))
    hi = utc_instant(as_date(end) + dt.timedelta(days=3))
    return lo, hi


def between_instants(ts: Column, start, end) -> Column:
    lo, hi = instant_bounds(start, end)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))
