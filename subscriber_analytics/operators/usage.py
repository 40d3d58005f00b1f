"""Usage aggregates over switch records and packet-data sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import activity_month, is_weekend, lenient_day
from ..functions.hashing import java_string_hash
from ..functions.numeric_text import parse_amount
from ..sources.tables import scan_warehouse

CALL_OUT = "MOC"
SMS_OUT = "SMO"

# Called-network prefixes of the operator's own network ("on-net").
ON_NET_PREFIXES = ["8491", "8494", "8488", "84123", "84124", "84125", "84127", "84129"]


def _on_net(c: Column, prefixes: Sequence[str] = ON_NET_PREFIXES) -> Column:
    return c.isin(*prefixes)


def _off_net(c: Column, prefixes: Sequence[str] = ON_NET_PREFIXES) -> Column:
    return c.isNotNull() & ~c.isin(*prefixes)


def monthly_voice_sms(calls: DataFrame, year: str = "2017", on_net: Sequence[str] = ON_NET_PREFIXES) -> DataFrame:
    """Per subscriber-month of ``year``: SMS sent and outgoing call seconds, total and on/off-net.

    ``on_net`` lists the called prefixes of the operator's own network.

    Every column is NULL when no row contributes to it. A NULL called prefix
    counts in the totals only.
    """
    t = F.col("call_type")
    p = F.col("b_subs_type")
    sms = t == SMS_OUT
    moc = t == CALL_OUT
    d = F.col("seconds")
    return (
        scan_warehouse(calls, year)
        .where(t.isin(CALL_OUT, SMS_OUT))
        .select(
            F.col("a_subs").alias("msisdn"),
            activity_month(F.col("activity_date")).alias("month"),
            "call_type",
            "b_subs_type",
            parse_amount(F.col("call_duration")).alias("seconds"),
        )
        .groupBy("msisdn", "month")
        .agg(
            F.sum(F.when(sms, F.lit(1))).alias("sms"),
            F.sum(F.when(sms & _on_net(p, on_net), F.lit(1))).alias("sms_on_net"),
            F.sum(F.when(sms & _off_net(p, on_net), F.lit(1))).alias("sms_off_net"),
            F.sum(F.when(moc, d)).alias("duration"),
            F.sum(F.when(moc & _on_net(p, on_net), d)).alias("duration_on_net"),
            F.sum(F.when(moc & _off_net(p, on_net), d)).alias("duration_off_net"),
        )
    )


def monthly_data_usage(data_sessions: DataFrame, year: str = "2017") -> DataFrame:
    """Downlink and uplink volume per subscriber-month of ``year``."""
    return (
        scan_warehouse(data_sessions, year)
        .select(
            F.col("a_subs").alias("msisdn"),
            activity_month(F.col("activity_date")).alias("month"),
            parse_amount(F.col("downlink")).alias("downlink"),
            parse_amount(F.col("uplink")).alias("uplink"),
        )
        .groupBy("msisdn", "month")
        .agg(F.sum("downlink").alias("downlink"), F.sum("uplink").alias("uplink"))
    )


def monthly_data_usage_compat(data_sessions: DataFrame, year: str = "2017") -> DataFrame:
    """Data volume per subscriber and day, labelled with its month."""
    return (
        scan_warehouse(data_sessions, year)
        .select(
            F.col("a_subs").alias("msisdn"),
            F.col("activity_date").alias("day"),
            parse_amount(F.col("downlink")).alias("downlink"),
            parse_amount(F.col("uplink")).alias("uplink"),
        )
        .groupBy("msisdn", "day")
        .agg(F.sum("downlink").alias("downlink"), F.sum("uplink").alias("uplink"))
        .select("msisdn", "day", activity_month(F.col("day")).alias("month"), "downlink", "uplink")
    )


VOICE_USAGE_COLUMNS = ["sms", "sms_on_net", "sms_off_net", "duration", "duration_on_net", "duration_off_net"]
DATA_USAGE_COLUMNS = ["downlink", "uplink"]


def combine_usage(voice: DataFrame, data: DataFrame) -> DataFrame:
    """Full outer merge of cohort-attached voice/SMS and data usage on (msisdn, cohort, month).

    A NULL cohort never equals anything, so such rows stay unmatched.
    """
    return voice.join(data, ["msisdn", "cohort", "month"], "full").select(
        "msisdn", "cohort", "month", *VOICE_USAGE_COLUMNS, *DATA_USAGE_COLUMNS
    )


def weekend_activity(calls: DataFrame) -> DataFrame:
    """Outgoing call seconds per subscriber split into weekday and weekend totals.

    The day is read leniently, so month and day roll over; a day that cannot be
    read counts nowhere.
    """
    day = lenient_day(F.col("activity_date"))
    secs = parse_amount(F.col("call_duration"))
    return (
        calls.where(F.col("call_type") == CALL_OUT)
        .select(F.col("a_subs").alias("msisdn"), day.alias("day"), secs.alias("secs"))
        .groupBy("msisdn")
        .agg(
            F.sum(F.when(F.col("day").isNotNull() & ~is_weekend(F.col("day")), F.col("secs"))).alias(
                "weekday_seconds"
            ),
            F.sum(F.when(is_weekend(F.col("day")), F.col("secs"))).alias("weekend_seconds"),
        )
    )


def usage_extremes(data_sessions: DataFrame) -> DataFrame:
    """True smallest and largest downlink per subscriber; NaN and NULL ignored, no caps."""
    v = parse_amount(F.col("downlink"))
    v = F.when(~F.isnan(v), v)
    return (
        data_sessions.select(F.col("a_subs").alias("msisdn"), v.alias("v"))
        .groupBy("msisdn")
        .agg(F.min("v").alias("min_downlink"), F.max("v").alias("max_downlink"))
    )


def keyed_daily_usage(data_sessions: DataFrame) -> DataFrame:
    """Subscriber-day data totals with a reproducible 32-bit ``code`` of the pair.

    The code is a hash and can collide; rows are identified by (msisdn, day).
    It is computed after the aggregate, once per output row.
    """
    totals = (
        data_sessions.select(
            F.col("a_subs").alias("msisdn"),
            F.col("activity_date").alias("day"),
            parse_amount(F.col("downlink")).alias("downlink"),
            parse_amount(F.col("uplink")).alias("uplink"),
        )
        .groupBy("msisdn", "day")
        .agg(F.sum("downlink").alias("downlink"), F.sum("uplink").alias("uplink"))
    )
    text = F.concat(
        F.lit("msisdn:"),
        F.coalesce(F.col("msisdn"), F.lit("null")),
        F.lit(",date:"),
        F.coalesce(F.col("day"), F.lit("null")),
    )
    return totals.withColumn("code", java_string_hash(text))


def daily_usage_rollup(calls: DataFrame, data_sessions: DataFrame) -> DataFrame:
    """Per subscriber and day: outgoing calls, their seconds, SMS sent and data volume.

    Both feeds are stacked into one narrow table and aggregated once, so there
    is one shuffle instead of two aggregates and a join.
    """
    t = F.col("call_type")
    voice = calls.select(
        F.col("a_subs").alias("msisdn"),
        F.col("activity_date").alias("day"),
        F.when(t == CALL_OUT, 1).otherwise(0).alias("is_call"),
        F.when(t == SMS_OUT, 1).otherwise(0).alias("is_sms"),
        F.when(t == CALL_OUT, parse_amount(F.col("call_duration"))).alias("secs"),
        F.lit(None).cast("double").alias("down"),
        F.lit(None).cast("double").alias("up"),
    )
    data = data_sessions.select(
        F.col("a_subs").alias("msisdn"),
        F.col("activity_date").alias("day"),
        F.lit(0).alias("is_call"),
        F.lit(0).alias("is_sms"),
        F.lit(None).cast("double").alias("secs"),
        parse_amount(F.col("downlink")).alias("down"),
        parse_amount(F.col("uplink")).alias("up"),
    )
    return (
        voice.unionByName(data)
        .groupBy("msisdn", "day")
        .agg(
            F.sum("is_call").cast("long").alias("calls_out"),
            F.sum("is_sms").cast("long").alias("sms_out"),
            F.sum("secs").alias("seconds_out"),
            F.sum("down").alias("downlink"),
            F.sum("up").alias("uplink"),
        )
    )


def on_net_traffic_share(calls: DataFrame) -> DataFrame:
    """Per month: SMS and call seconds to on-net and off-net numbers and the on-net shares."""
    t = F.col("call_type")
    p = F.col("b_subs_type")
    secs = F.when(t == CALL_OUT, parse_amount(F.col("call_duration")))
    agg = (
        calls.select(activity_month(F.col("activity_date")).alias("month"), "call_type", "b_subs_type",
                     secs.alias("secs"))
        .groupBy("month")
        .agg(
            F.count(F.when(t == SMS_OUT, 1)).alias("sms"),
            F.count(F.when((t == SMS_OUT) & _on_net(p), 1)).alias("sms_on_net"),
            F.count(F.when((t == SMS_OUT) & _off_net(p), 1)).alias("sms_off_net"),
            F.coalesce(F.sum("secs"), F.lit(0.0)).alias("seconds"),
            F.coalesce(F.sum(F.when(_on_net(p), F.col("secs"))), F.lit(0.0)).alias("seconds_on_net"),
            F.coalesce(F.sum(F.when(_off_net(p), F.col("secs"))), F.lit(0.0)).alias("seconds_off_net"),
        )
    )
    sms_known = F.col("sms_on_net") + F.col("sms_off_net")
    secs_known = F.col("seconds_on_net") + F.col("seconds_off_net")
    return agg.select(
        "*",
        F.when(sms_known != 0, F.col("sms_on_net") / sms_known).alias("sms_on_net_share"),
        F.when(secs_known != 0, F.col("seconds_on_net") / secs_known).alias("seconds_on_net_share"),
    )


def called_network_traffic(calls: DataFrame) -> DataFrame:
    """Per month and called network prefix: outgoing calls, their seconds, SMS sent and distinct callers.

    Interconnect pricing starts from this table. A NULL prefix (unknown network)
    is its own row. Distinct callers are counted exactly: the (month, prefix,
    caller) pairs are reduced map-side first, so a bulk sender adds one pair
    per task rather than all its rows.
    """
    t = F.col("call_type")
    p = F.col("b_subs_type")
    return (
        calls.where(t.isin(CALL_OUT, SMS_OUT))
        .select(
            activity_month(F.col("activity_date")).alias("month"),
            p.alias("called_prefix"),
            F.col("a_subs").alias("caller"),
            "call_type",
            F.when(t == CALL_OUT, parse_amount(F.col("call_duration"))).alias("secs"),
        )
        .groupBy("month", "called_prefix")
        .agg(
            F.count(F.when(t == CALL_OUT, 1)).alias("calls"),
            F.coalesce(F.sum("secs"), F.lit(0.0)).alias("call_seconds"),
            F.count(F.when(t == SMS_OUT, 1)).alias("sms"),
            F.countDistinct("caller").alias("callers"),
        )
        .withColumn("on_net", F.coalesce(_on_net(F.col("called_prefix")), F.lit(False)))
    )
