"""Dates that the feeds carry as sliced text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import int_or_null, strip_control

# Day key given to rows whose source date is missing or too short.
FALLBACK_DAY = "20170000"


def day_key_from_update_time(c: Column) -> Column:
    """``yyyyMMdd`` from a ``yyyy-MM-dd...`` profile time; long junk passes through."""
    t = strip_control(c)
    return F.when(t.isNull() | (F.length(t) < 10), F.lit(FALLBACK_DAY)).otherwise(
        F.replace(F.substring(t, 1, 10), F.lit("-"), F.lit(""))
    )


def day_key_from_begin_date(c: Column) -> Column:
    """First eight characters of a ``yyyyMMddHHmmss`` charging time."""
    t = strip_control(c)
    return F.when(t.isNull() | (F.length(t) < 8), F.lit(FALLBACK_DAY)).otherwise(F.substring(t, 1, 8))


def snapshot_month(file_name: Column) -> Column:
    """``yyyyMM`` of a line-status snapshot file named ``XXXXXXXX_ddMMyyyy...`` or ``..._yyyyMMdd...``."""
    return F.when(
        F.substring(file_name, 13, 2) == "20",
        F.concat(F.substring(file_name, 13, 4), F.substring(file_name, 11, 2)),
    ).otherwise(F.substring(file_name, 9, 6))


def bill_month(file_name: Column) -> Column:
    """``yyyyMM`` of a bill file named ``MMyyyy_...``."""
    return F.concat(F.substring(file_name, 3, 4), F.substring(file_name, 1, 2))


def activity_month(day: Column) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` activity day."""
    return F.substring(day, 1, 6)


def month_of_year(day: Column) -> Column:
    """``MM`` of a ``yyyyMMdd`` activity day, years merged."""
    return F.substring(day, 5, 2)


def version_time(c: Column) -> Column:
    """Profile time as a timestamp: stripped, first 19 characters, ``yyyy-MM-dd HH:mm:ss``; NULL otherwise."""
    return F.try_to_timestamp(F.substring(strip_control(c), 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))


def lenient_day(c: Column) -> Column:
    """Calendar date of ``yyyyMMdd`` text where month and day roll over (``20170631`` is 1 July).

    Text that is not eight digits gives NULL.
    """
    ok = c.rlike(r"\A[0-9]{8}\z")
    y = int_or_null(F.substring(c, 1, 4))
    m = int_or_null(F.substring(c, 5, 2))
    d = int_or_null(F.substring(c, 7, 2))
    start = F.make_date(F.when(ok & (y >= 1), y).otherwise(F.lit(1970)), F.lit(1), F.lit(1))
    return F.when(ok & (y >= 1), F.date_add(F.add_months(start, m - 1), d - 1))


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(day).isin(1, 7)


def is_month(month: Column) -> Column:
    """Whether text is a real ``yyyyMM`` month."""
    return month.rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z")


def month_after(month: Column) -> Column:
    """The calendar month after a ``yyyyMM`` month; NULL for any other text."""
    first = F.try_to_date(F.when(month.rlike(r"\A[0-9]{6}\z"), F.concat(month, F.lit("01"))), "yyyyMMdd")
    return F.date_format(F.add_months(first, 1), "yyyyMM")
