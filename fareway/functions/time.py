"""Calendar parts and minute arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: str) -> Column:
    """A wall-clock timestamp literal; string to ``timestamp_ntz`` casts never consult the session zone."""
    return F.lit(value).cast("timestamp_ntz")


def part(kind: str, ts: Column | str) -> Column:
    """A calendar part (year, month, day or hour) as ``bigint``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    fn = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}[kind]
    return fn(col).cast("bigint")


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a wall-clock timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both truncated to the minute, then subtracted.

    10:00:59 to 10:01:01 is 1 and 10:00:01 to 10:00:59 is 0. Built from day, hour and minute
    differences so that no zone conversion (and no daylight-saving gap) can shift the result.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    days = F.datediff(b.cast("date"), a.cast("date")).cast("bigint")
    return days * 1440 + (F.hour(b) - F.hour(a)).cast("bigint") * 60 + (F.minute(b) - F.minute(a)).cast("bigint")


def day_name(d: Column | str) -> Column:
    """Full English day name, such as ``Monday``."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "EEEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.dayofweek(col).isin(1, 7)


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp or date, month zero-padded."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d-%02d", F.year(col), F.month(col))
