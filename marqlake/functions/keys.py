"""Column helpers for keys, periods, run stamps and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(year: str | Column = "Year", month: str | Column = "Month") -> Column:
    """``YYYY-MM`` sort key: the year, a dash and the month left-padded with
    '0' to two characters.  ``lpad`` also cuts a longer month to its first
    two characters, which keeps the key two digits wide."""
    return F.concat(col(year).cast("string"), F.lit("-"), F.lpad(col(month).cast("string"), 2, "0"))


def period_index(year: str | Column = "Year", month: str | Column = "Month") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return col(year) * 12 + col(month) - 1


def utc_wall_clock(ts: str | Column) -> Column:
    """The timestamp shifted so that formatting it in the session time zone
    prints its UTC wall clock, whatever the session time zone is."""
    return F.to_utc_timestamp(col(ts), F.current_timezone())


def utc_date_key(ts: str | Column) -> Column:
    """Run date ``yyyyMMdd`` of a timestamp, in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyyMMdd")


def batch_id(landed_at: str | Column, file_id: str | Column) -> Column:
    """Batch number of a delivered file: its landing time in UTC as the number
    ``yyyyMMddHHmmss``, times 100, plus the file id modulo 100.  Later
    deliveries get greater numbers."""
    stamp = F.date_format(utc_wall_clock(landed_at), "yyyyMMddHHmmss").cast("long")
    return stamp * 100 + F.pmod(col(file_id), F.lit(100))


def round2(x: Column) -> Column:
    """Round half away from zero to two places."""
    return F.round(x, 2)


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """Percent change rounded to two places; NULL on an absent or zero base."""
    diff = (col(current) - col(previous)).cast("double")
    return round2(F.try_divide(diff, col(previous)) * 100)


def pct_of(part: str | Column, total: str | Column) -> Column:
    """100 * part / total, unrounded; NULL when the total is zero."""
    return F.try_divide(col(part).cast("double") * 100, col(total))
