"""Reading free-form times sent with meal calls.

A time text, after trimming white space, is one of:

* empty or missing: no time;
* containing ``T`` or ``-``: a date and time ``YYYY-MM-DD[T| ]HH:MM[:SS]``,
  local to the subject's zone unless it ends in ``Z`` or ``+HH:MM``/``-HH:MM``;
* otherwise ``H:MM`` or ``HH:MM`` (hour 0-23, minute 0-59): that local time on
  the subject's local date of arrival.

Anything else is unreadable.  All parsing is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.time import instant_from_wall_clock, local_date

FULL_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(:(\d{2}))?(Z|[+-]\d{2}:\d{2})?$"
#: Offsets that exist: up to 18 hours.
OFFSET_PATTERN = r"^(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)$"
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2})$"


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group)


def _num(text: Column) -> Column:
    return text.try_cast("int")


def parse_time_text(text: Column, received_at: Column, zone: Column) -> tuple[Column, Column, Column]:
    """Return ``(instant, readable, sent)`` for a time text.

    ``sent`` is true when the trimmed text is non-empty; ``readable`` is true
    when it is empty or parses; ``instant`` is the parsed instant (NULL when
    empty or unreadable).
    """
    t = trim_space(text)
    sent = t.isNotNull() & (t != "")
    has_date = t.contains("T") | t.contains("-")

    day = F.try_to_date(_part(t, FULL_PATTERN, 1), "yyyy-MM-dd")
    hh, mi = _num(_part(t, FULL_PATTERN, 2)), _num(_part(t, FULL_PATTERN, 3))
    ss = F.coalesce(_num(_part(t, FULL_PATTERN, 5)), F.lit(0))
    offset = _part(t, FULL_PATTERN, 6)
    offset_ok = (offset == "") | offset.rlike(OFFSET_PATTERN)
    full_ok = (t.rlike(FULL_PATTERN) & day.isNotNull() & (hh <= 23) & (mi <= 59) & (ss <= 59)
               & offset_ok)
    full_local = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hh, mi, ss)
    full_zone = (F.when(offset == "", zone).when(offset == "Z", F.lit("UTC"))
                 .when(offset_ok, offset).otherwise(F.lit("UTC")))
    full_instant = instant_from_wall_clock(full_local, full_zone)

    ch, cm = _num(_part(t, CLOCK_PATTERN, 1)), _num(_part(t, CLOCK_PATTERN, 2))
    clock_ok = t.rlike(CLOCK_PATTERN) & (ch <= 23) & (cm <= 59)
    clock_local = (local_date(received_at, zone).cast("timestamp_ntz")
                   + F.make_dt_interval(F.lit(0), ch, cm, F.lit(0)))
    clock_instant = instant_from_wall_clock(clock_local, zone)

    ok = F.when(has_date, full_ok).otherwise(clock_ok)
    readable = ~sent | F.coalesce(ok, F.lit(False))
    instant = F.when(sent & has_date & full_ok, full_instant).when(
        sent & ~has_date & clock_ok, clock_instant)
    return instant, readable, sent
