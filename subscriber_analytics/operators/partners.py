"""Traffic with other operators: interconnect settlement and usage while roaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import activity_month
from ..functions.numeric_text import canonical_number, parse_amount
from ..functions.text import strip_control
from .usage import CALL_OUT, ON_NET_PREFIXES, SMS_OUT

CALL_IN = "MTC"
SMS_IN = "SMT"
HOME_COUNTRY = "452"


def interconnect_settlement(
    calls: DataFrame, tariffs: DataFrame, own_prefixes: Sequence[str] = ON_NET_PREFIXES
) -> DataFrame:
    """Minutes and SMS exchanged with each partner network per month, priced by ``tariffs``.

    The traffic is summed per (network, month) before it meets the tariffs, so
    the join sees a few rows per partner. Traffic without a tariff is listed
    with NULL money columns.
    """
    t = F.col("call_type")

    def minutes(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(t == kind, F.col("seconds"))), F.lit(0.0)) / 60

    traffic = (
        calls.where(t.isin(CALL_OUT, CALL_IN, SMS_OUT, SMS_IN))
        .where(F.col("b_subs_type").isNotNull() & ~F.col("b_subs_type").isin(*own_prefixes))
        .select(
            F.col("b_subs_type").alias("network"),
            activity_month(F.col("activity_date")).alias("month"),
            "call_type",
            parse_amount(F.col("call_duration")).alias("seconds"),
        )
        .groupBy("network", "month")
        .agg(
            minutes(CALL_OUT).alias("minutes_out"),
            minutes(CALL_IN).alias("minutes_in"),
            F.count_if(t == SMS_OUT).alias("sms_out"),
            F.count_if(t == SMS_IN).alias("sms_in"),
        )
    )
    prices = tariffs.select("network", "month", "price_per_minute", "price_per_sms")

    def price(direction: str) -> Column:
        return (F.col(f"minutes_{direction}") * F.col("price_per_minute")
                + F.col(f"sms_{direction}") * F.col("price_per_sms"))

    return traffic.join(prices, ["network", "month"], "left").select(
        *traffic.columns, price("out").alias("cost"), price("in").alias("revenue"),
        (price("in") - price("out")).alias("balance"),
    )


def wall_clock_time(text: Column) -> Column:
    """``yyyyMMddHHmmss`` text as a time without zone; NULL unless it is a real date and time."""
    parts = [F.substring(text, start, width).try_cast("int")
             for start, width in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    # A 60th second would roll over into the next minute.
    real = text.rlike(r"\A[0-9]{14}\z") & (parts[5] < 60)
    return F.when(real, F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")))


def foreign_stays(attachments: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Periods [since, until) that a number spent on a foreign network; the last one of a number may be open.

    Attachments of one number at the same time count as one, to the greatest
    network code, so repeated rows change nothing.
    """
    changes = (
        attachments.select(
            canonical_number(F.col("msisdn")).alias("number"),
            F.col("attached_at").cast("timestamp_ntz").alias("since"),
            "network",
        )
        .where(F.col("number").isNotNull())
        .groupBy("number", "since")
        .agg(F.max("network").alias("network"))
    )
    until = F.lead("since").over(Window.partitionBy("number").orderBy("since"))
    return changes.withColumn("until", until).where(~F.col("network").startswith(home_country))


def roaming_usage(
    calls: DataFrame, data_charges: DataFrame, attachments: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Calls, SMS and data per number, visited foreign network and month.

    Usage joins the few foreign stays of its own number; records of numbers that
    never left drop out there. The stays are shuffled apart from the window that
    made them, so that adaptive execution can split a busy number over tasks.
    """
    t = F.col("call_type")
    switch = calls.where(t.isin(CALL_OUT, CALL_IN, SMS_OUT)).select(
        canonical_number(F.col("a_subs")).alias("number"),
        wall_clock_time(F.concat("activity_date", "start_time")).alias("at"),
        "call_type",
        F.when(t != SMS_OUT, parse_amount(F.col("call_duration"))).alias("seconds"),
        F.lit(None).cast("double").alias("bytes"),
    )
    data = data_charges.select(
        canonical_number(F.col("a_subs")).alias("number"),
        wall_clock_time(F.substring(strip_control(F.col("begin_date")), 1, 14)).alias("at"),
        F.lit(None).cast("string").alias("call_type"),
        F.lit(None).cast("double").alias("seconds"),
        parse_amount(F.col("usage")).alias("bytes"),
    )
    usage = switch.unionByName(data).where(F.col("number").isNotNull() & F.col("at").isNotNull())
    during = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    stays = foreign_stays(attachments, home_country).withColumnRenamed("number", "_number").hint("rebalance")
    return (
        usage.join(stays, (F.col("number") == F.col("_number")) & during)
        .groupBy("number", "network", F.date_format("at", "yyyyMM").alias("month"))
        .agg(
            F.count_if(t == CALL_OUT).alias("calls_out"),
            F.count_if(t == CALL_IN).alias("calls_in"),
            F.count_if(t == SMS_OUT).alias("sms_out"),
            F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
            F.coalesce(F.sum("bytes"), F.lit(0.0)).alias("data_bytes"),
        )
    )
