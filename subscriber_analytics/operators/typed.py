"""Typed columns from text: numbers, dates and times, with what could not be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric_text import parse_amount
from ..functions.text import strip_control

NUMBERS = ("tien", "call_duration", "downlink", "uplink", "duration", "core_balance", "voice_and_sms_on_net", "usage")
COMPACT_DAYS = ("activity_date",)
WRITTEN_DAYS = ("birthday", "registdate")
WRITTEN_TIMES = ("update_time", "last_configuration", "last_detection")
COMPACT_TIMES = ("begin_date", "end_date")
TIMES_OF_DAY = ("start_time",)


def _day(text: Column) -> Column:
    """The date of exactly ``yyyyMMdd``; null for days that do not exist, year 0000 included."""
    return F.when(text.rlike(r"\A[0-9]{8}\z") & ~text.startswith("0000"), F.try_to_date(text, "yyyyMMdd"))


def _time(text: Column) -> Column:
    """The timestamp of exactly ``yyyyMMddHHmmss``."""
    real = text.rlike(r"\A[0-9]{8}([01][0-9]|2[0-3])([0-5][0-9]){2}\z") & _day(F.substring(text, 1, 8)).isNotNull()
    return F.when(real, F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")))


def typed_column(name: str) -> Column | None:
    """The typed reading of a text column known by its name; null where it cannot be read, None for other columns."""
    text = strip_control(F.col(name))
    if name in NUMBERS:
        return parse_amount(text)
    if name in COMPACT_DAYS:
        return _day(text)
    if name in WRITTEN_DAYS:
        return _day(F.regexp_replace(F.substring(text, 1, 10), r"\A([0-9]{2})[^0-9]([0-9]{2})[^0-9]([0-9]{4})\z", "$3$2$1"))
    if name in WRITTEN_TIMES:
        form = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
        # A text of digits only is not of this form, though it would read as one once the signs are gone.
        start = F.substring(text, 1, 19)
        return F.when(start.rlike(form), _time(F.regexp_replace(start, form, "$1$2$3$4$5$6")))
    if name in COMPACT_TIMES:
        return _time(F.substring(text, 1, 14))
    if name in TIMES_OF_DAY:
        day = strip_control(F.col("activity_date"))
        return F.when(F.length(day) == 8, _time(F.concat(day, text)))
    return None


def typed_table(df: DataFrame) -> DataFrame:
    """``df`` with every column that :func:`typed_column` knows in its own type; all rows and other columns stay."""
    found = {c: typed_column(c) for c in df.columns}
    return df.select(*[F.col(f"`{c}`") if typed is None else typed.alias(c) for c, typed in found.items()])


def unread_texts(df: DataFrame) -> DataFrame:
    """(column_name, text, rows, missing, converted) for each typed column: one row per distinct rejected text, and one with the totals.

    The row with null ``text`` counts all rows, the missing and the converted
    ones; other rows count a text that could not be read.
    """
    found = {c: typed for c in df.columns if (typed := typed_column(c)) is not None}
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(strip_control(F.col(c)) == "", F.lit(True)).alias("missing"),
            typed.isNotNull().alias("converted"),
            F.when((strip_control(F.col(c)) != "") & typed.isNull(), F.col(c)).alias("text"),
        )
        for c, typed in found.items()
    ])
    cell = df.select(F.explode(cells).alias("cell")).select("cell.*")
    return cell.groupBy("column_name", "text").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing").alias("missing"), F.count_if("converted").alias("converted")
    )
