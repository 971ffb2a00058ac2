"""Compact trade moments ``yyyyMMddHHmmssSSS`` <-> zone-less timestamps.

Spark cannot parse a 17-digit moment with one pattern, so the fields are cut
by position and assembled with ``try_make_timestamp_ntz``, which yields null
for impossible dates. Formatting works from the numeric fields, so neither
direction ever passes through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT_SHAPE = r"^[0-9]{17}$"
MS_PER_DAY = 86_400_000


def _field(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def moment_parts(moment: Column) -> tuple[Column, Column, Column]:
    """``(valid, day, tod)`` of a 17-digit moment: validity, date and ms of day.

    Each field is cut by position and read as an integer; the calendar check
    (month lengths, leap years, hour 00-23, minute and second 00-59, year from
    0001) is integer arithmetic, so it stays cheap wherever the optimizer
    copies it, for instance into pushed-down filters. ``day`` and ``tod`` are
    only meaningful where ``valid`` holds.
    """
    y, mo, d = _field(moment, 1, 4), _field(moment, 5, 2), _field(moment, 7, 2)
    hh, mi, ss, ms = _field(moment, 9, 2), _field(moment, 11, 2), _field(moment, 13, 2), _field(moment, 15, 3)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = F.when(mo == 2, F.when(leap, 29).otherwise(28)).when(mo.isin(4, 6, 9, 11), 30).otherwise(31)
    calendar = F.coalesce(
        (y >= 1) & (mo >= 1) & (mo <= 12) & (d >= 1) & (d <= month_days) & (hh <= 23) & (mi <= 59) & (ss <= 59),
        F.lit(False),
    )
    valid = calendar & F.coalesce(moment.rlike(MOMENT_SHAPE), F.lit(False))
    # only the cheap calendar check guards the date, so the pattern test is not repeated
    day = F.when(calendar, F.make_date(y, mo, d))
    tod = hh * 3_600_000 + mi * 60_000 + ss * 1000 + ms
    return valid, day, tod


def parse_moment(moment: Column) -> Column:
    """Timestamp (``timestamp_ntz``) of a 17-digit moment, or null if it is not one.

    Valid means exactly 17 ASCII digits naming a real calendar date from year
    0001 on and a time with hour 00-23 and minute and second 00-59.
    """
    valid, day, tod = moment_parts(moment)
    return F.when(valid, day_offset_timestamp(day, tod))


def ms_of_day(ts: Column) -> Column:
    """Milliseconds since midnight of a zone-less timestamp, truncating microseconds."""
    seconds = F.extract(F.lit("SECOND"), ts)
    return (
        F.hour(ts) * 3_600_000
        + F.minute(ts) * 60_000
        + F.floor(seconds * 1000).cast("int")
    ).cast("int")


def day_offset_timestamp(day: Column, offset_ms: Column) -> Column:
    """``day`` (a date) plus ``offset_ms`` milliseconds, as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", offset_ms, day.cast("timestamp_ntz"))


def format_day_offset(day: Column, offset_ms: Column) -> Column:
    """17-digit moment text of ``day`` plus ``offset_ms`` (0 <= offset < one day)."""
    hh = F.floor(offset_ms / 3_600_000)
    mi = F.floor(offset_ms / 60_000) % 60
    ss = F.floor(offset_ms / 1000) % 60
    ms = offset_ms % 1000
    return F.concat(
        F.date_format(day, "yyyyMMdd"),
        F.lpad(hh.cast("string"), 2, "0"),
        F.lpad(mi.cast("string"), 2, "0"),
        F.lpad(ss.cast("string"), 2, "0"),
        F.lpad(ms.cast("string"), 3, "0"),
    )


def format_moment(ts: Column) -> Column:
    """17-digit moment text of a zone-less timestamp, zone-independent."""
    return format_day_offset(F.to_date(ts), ms_of_day(ts))


def hhmm_to_ms(text: Column) -> Column:
    """Milliseconds since midnight of an ``HHmm`` string, null unless a valid time."""
    hh = _field(text, 1, 2)
    mm = _field(text, 3, 2)
    ok = text.rlike(r"^[0-9]{4}$") & (hh < 24) & (mm < 60)
    return F.when(ok, (hh * 3_600_000 + mm * 60_000).cast("int"))


def yyyymmdd_to_date(text: Column) -> Column:
    """Date of a ``yyyyMMdd`` string, null unless it names a real calendar date."""
    built = F.call_function(
        "try_make_timestamp_ntz",
        _field(text, 1, 4),
        _field(text, 5, 2),
        _field(text, 7, 2),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(8,3)"),
    )
    return F.when(text.rlike(r"^[0-9]{8}$"), F.to_date(built))
