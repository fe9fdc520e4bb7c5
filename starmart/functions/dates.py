"""Epoch-text parsing and calendar labels.

Epoch texts hold seconds since 1970-01-01 UTC. Parsing never consults the
session time zone and never raises, whatever the ANSI setting: the integer
part is extracted by pattern, range-checked and turned into a day with
integer arithmetic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar of the warehouse: 2000-01-01 to 2031-01-01 inclusive.
CALENDAR_START = _dt.date(2000, 1, 1)
CALENDAR_END = _dt.date(2031, 1, 1)

# Seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300799
_SECONDS_PER_DAY = 86400

# Optional surrounding white space, optional minus, digits, optional fraction.
_EPOCH_PATTERN = r"^\s*(-?[0-9]+)(\.[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, body) -> Column:
    """Evaluate ``value`` once and apply ``body`` to it.

    The optimizer copies a reused expression into every place that uses it
    (filters pushed below projections, both sides of a range check), so an
    expensive parse would run several times per row. A one-element array
    and ``transform`` bind the value to a lambda variable instead.
    """
    return F.transform(F.array(value), body)[0]


def _whole_seconds(t: Column) -> Column:
    # '' when the text does not match, which try_cast turns into null.
    return F.regexp_extract(t, _EPOCH_PATTERN, 1).try_cast("bigint")


def epoch_seconds(text) -> Column:
    """Whole seconds of an epoch text (fraction truncated), or null.

    Null for anything that is not an optional sign, digits and an optional
    fraction, and for values outside years 1-9999.
    """
    return _once(_whole_seconds(_col(text)),
                 lambda n: F.when((n >= _MIN_SECONDS) & (n <= _MAX_SECONDS), n))


_MIN_DAY = _MIN_SECONDS // _SECONDS_PER_DAY  # 0001-01-01
_MAX_DAY = _MAX_SECONDS // _SECONDS_PER_DAY  # 9999-12-31


def epoch_text_to_date(text, zone: str = "UTC") -> Column:
    """Calendar day (DateType) of an epoch text in the given zone, or null."""
    n = _whole_seconds(_col(text))
    if zone.upper() == "UTC":
        # floor of an exact division: correct for negative seconds too.
        return _once(F.floor(n / _SECONDS_PER_DAY), lambda d: F.date_from_unix_date(
            F.when((d >= _MIN_DAY) & (d <= _MAX_DAY), d).cast("int")))

    def local_day(s: Column) -> Column:
        ts = F.timestamp_add("SECOND", s, F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts).cast("date")

    return _once(n, lambda s: F.when((s >= _MIN_SECONDS) & (s <= _MAX_SECONDS), local_day(s)))


def epoch_text_to_day(text, zone: str = "UTC") -> Column:
    """Day of an epoch text as yyyy-MM-dd text, or null."""
    return epoch_text_to_date(text, zone).cast("string")


def in_calendar(day: Column, start: _dt.date = CALENDAR_START,
                end: _dt.date = CALENDAR_END) -> Column:
    """True when a DateType value lies in the calendar; false for null."""
    return F.coalesce(day.between(F.lit(start), F.lit(end)), F.lit(False))


def zero_pad(c, width: int = 2) -> Column:
    """Integer as text, left-padded with zeros to the width (9 -> '09')."""
    s = _col(c).cast("string")
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def age_band(age) -> Column:
    """Decade label of an age: b*10 ' - ' b'9', except '18 - 19' for b = 1.

    Integer division, so 25 -> '20 - 29', 9 -> '0 - 09', 100 -> '100 - 109'.
    """
    b = F.floor(_col(age) / 10).cast("bigint")
    return (
        F.when(b == 1, F.lit("18 - 19"))
        .otherwise(F.concat((b * 10).cast("string"), F.lit(" - "), b.cast("string"), F.lit("9")))
    )
