"""Revenue control: usage that was never charged, and what other prices would bring in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bands import spend_band
from ..functions.dates import activity_month, day_key_from_begin_date
from ..functions.numeric_text import canonical_number, parse_amount
from .charges import CALL_ATTEMPT, SMS_ORIGINATING
from .usage import CALL_OUT, SMS_OUT

MEGABYTE = 1 << 20


@dataclass(frozen=True)
class PricePlan:
    """Prices in currency units."""

    on_net_second: float = 5.0
    other_second: float = 15.0
    sms: float = 250.0
    megabyte: float = 60.0


def _amount(column: str) -> Column:
    return F.coalesce(parse_amount(F.col(column)), F.lit(0.0))


def uncharged_usage(
    calls: DataFrame, data_sessions: DataFrame, voice_charges: DataFrame, raw_data_charges: DataFrame
) -> DataFrame:
    """Per number, month and service (call, sms, data): used, charged, and the part of each that the other lacks.

    Calls and SMS are counted, data is measured in bytes. Usage and charges are
    compared day by day, so a charge on another day does not make up for a
    missing one. The four feeds are stacked and summed once, map-side first.
    """

    def records(feed: DataFrame, service: Column, day: Column, used: Column, charged: Column) -> DataFrame:
        return feed.select(
            canonical_number(F.col("a_subs")).alias("number"), day.alias("day"), service.alias("service"), used.alias("used"),
            charged.alias("charged"),
        ).where(F.col("number").isNotNull() & F.col("service").isNotNull())

    day, none, one = F.col("activity_date"), F.lit(0.0), F.lit(1.0)

    def kind(column: str, call: str, sms: str) -> Column:
        return F.when(F.col(column) == call, "call").when(F.col(column) == sms, "sms")

    data = F.lit("data")
    stacked = (
        records(calls, kind("call_type", CALL_OUT, SMS_OUT), day, one, none)
        .unionByName(records(voice_charges, kind("activity_type", CALL_ATTEMPT, SMS_ORIGINATING), day, none, one))
        .unionByName(records(data_sessions, data, day, _amount("downlink") + _amount("uplink"), none))
        .unionByName(records(raw_data_charges, data, day_key_from_begin_date(F.col("begin_date")), none, _amount("usage")))
    )
    daily = stacked.groupBy("number", "day", "service").agg(F.sum("used").alias("used"), F.sum("charged").alias("charged"))
    gap = F.col("used") - F.col("charged")
    return daily.groupBy("number", activity_month(F.col("day")).alias("month"), "service").agg(
        F.sum("used").alias("used"),
        F.sum("charged").alias("charged"),
        F.sum(F.greatest(gap, F.lit(0.0))).alias("uncharged"),
        F.sum(F.greatest(-gap, F.lit(0.0))).alias("unused"),
    )


def price_plan_simulation(
    voice_usage: DataFrame, data_usage: DataFrame, charges: DataFrame, plan: PricePlan = PricePlan(), year: str = "2017"
) -> DataFrame:
    """Subscriber-months of ``year`` by spend band, as charged and under ``plan``, with both sums.

    Takes monthly usage and the combined monthly charges; a subscriber-month
    counts if any of them has it, and what it lacks counts as 0. All three are
    grouped by subscriber and month already, so merging them adds no shuffle.
    """
    months = [f"{year}{month:02d}" for month in range(1, 13)]
    merged = voice_usage.join(data_usage, ["msisdn", "month"], "full").join(charges, ["msisdn", "month"], "full")

    def known(column: str) -> Column:
        return F.coalesce(F.col(column).cast("double"), F.lit(0.0))

    charged = known("call_core") + known("sms_core") + known("data_core")
    simulated = (
        plan.on_net_second * known("duration_on_net")
        + plan.other_second * (known("duration") - known("duration_on_net"))
        + plan.sms * known("sms")
        + plan.megabyte * (known("downlink") + known("uplink")) / MEGABYTE
    )
    return (
        merged.where(F.col("month").isin(months))
        .select("month", charged.alias("charged"), simulated.alias("simulated"))
        .groupBy("month", spend_band(F.col("charged")).alias("band"), spend_band(F.col("simulated")).alias("new_band"))
        .agg(F.count(F.lit(1)).alias("subscribers"), F.sum("charged").alias("charged"), F.sum("simulated").alias("simulated"))
    )
