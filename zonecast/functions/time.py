"""Pickup-time parsing and time-of-day features.

Meter feeds deliver pickup times as text in one of two layouts:

* ``yyyy-MM-dd HH:mm:ss`` with fixed-width fields (the trip feed), and
* ``M/d/yyyy H:mm`` with optional ``:ss`` (the labelled trip files), where
  month, day and hour have one or two digits and minutes and seconds two.

The text must match a layout exactly and name a real calendar date and time;
anything else parses to null rather than raising, so one malformed record
never fails a job. Times are wall-clock with no zone and are kept as
``TIMESTAMP_NTZ``: no session time zone or daylight-saving rule can move a
pickup into another slot. Weekday names come from ``dayofweek`` for the same
reason (no formatter, no locale).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in dayofweek() order (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# The two accepted layouts, anchored at both ends (\z: no trailing newline either).
ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
US_LAYOUT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    # try_make_timestamp_ntz rejects impossible dates (31 June) and out-of-range
    # fields, but rolls a 60th second into the next minute and accepts year 0.
    ok = (year >= 1) & (second < 60)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_trip_time(text: Column | str) -> Column:
    """Parse pickup or dropoff text into a ``TIMESTAMP_NTZ``; null when invalid.

    Text in the ISO layout is cast as a whole once one anchored match has
    accepted it; only text in the US layout pays for group extraction. Each branch is evaluated only when its layout
    matched, and the compiled patterns are reused across rows.
    """
    t = _col(text)

    def us_field(group: int) -> Column:
        return F.regexp_extract(t, US_LAYOUT, group).try_cast("int")

    # There is no year 0, but a cast accepts it.
    iso = F.when(~t.startswith("0000"), t.try_cast("timestamp_ntz"))
    us = _checked(us_field(3), us_field(1), us_field(2), us_field(4), us_field(5), F.coalesce(us_field(6), F.lit(0)))
    return F.when(t.rlike(ISO_LAYOUT), iso).when(t.rlike(US_LAYOUT), us)


def split_datetime(text: Column | str) -> tuple[Column, Column]:
    """Split raw text on ASCII spaces into (date part, time part), as text.

    The date part is the text before the first space (all of it when there is
    no space); the time part lies between the first and second space, and is
    null when there is no space. Nothing is trimmed or checked.
    """
    t = _col(text)
    parts = F.split(t, " ", -1)
    return F.get(parts, 0), F.get(parts, 1)


def weekday_name(ts: Column | str) -> Column:
    """Full English name of the real weekday of a timestamp or date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, F.dayofweek(F.to_date(_col(ts))) - 1)


def fractional_hour(ts: Column | str) -> Column:
    """Hour plus minute / 60 as a double; seconds are ignored (08:45:59 is 8.75)."""
    t = _col(ts)
    return F.hour(t) + F.minute(t) / F.lit(60.0)


def time_slot(ts: Column | str) -> Column:
    """Two-hour slot of the day, 1 (00:00-01:59) to 12 (22:00-23:59), as int."""
    return (F.floor(F.hour(_col(ts)) / F.lit(2)) + F.lit(1)).cast("int")


def normalize_weekday(text: Column | str) -> Column:
    """Canonical weekday name for request text, or null when it is not one.

    Surrounding white space is removed and case is ignored; abbreviations and
    other text are not weekday names.
    """
    cleaned = F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    lowered = F.array(*[F.lit(n.lower()) for n in WEEKDAY_NAMES])
    pos = F.array_position(lowered, cleaned)
    return F.when(pos > 0, F.get(names, (pos - 1).cast("int")))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock time, with its fraction; no time zone is involved."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The wall-clock time that whole seconds from 1970-01-01 00:00 stand for, as a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
