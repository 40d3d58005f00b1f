"""Monthly billing and charging aggregates, their merge and spend bands.

Each aggregate groups by (subscriber, month). Spark splits it into a map-side
partial aggregate and a final one, so a bulk line with a large share of the
rows becomes one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.balances import BALANCE_ACCOUNTS, balance_entries
from ..functions.bands import spend_band
from ..functions.dates import activity_month, bill_month, day_key_from_begin_date, month_of_year
from ..functions.numeric_text import parse_amount

CALL_ATTEMPT = "OutgoingCallAttempt"
SMS_ORIGINATING = "Cap3OriginatingSms"
UNIT_BASED = "unitBasedCharge"

VOICE_CHARGE_COLUMNS = ["voice_core", "call_core", "sms_core", "voice_other_core", "call_promo", "sms_promo"]
DATA_CHARGE_COLUMNS = ["data_core", "data_other_core"]


def monthly_billing(billing: DataFrame) -> DataFrame:
    """Billed amount per subscriber and bill month; several files of a month add together."""
    return (
        billing.select(
            F.col("ma_tb").alias("msisdn"),
            bill_month(F.col("last_updated_file")).alias("month"),
            parse_amount(F.col("tien")).alias("tien"),
        )
        .groupBy("msisdn", "month")
        .agg(F.sum("tien").alias("amount"))
    )


def monthly_billing_compat(billing: DataFrame) -> DataFrame:
    """Billed amount per subscriber and bill file, so a reissued file counts on its own."""
    return (
        billing.select(
            F.col("ma_tb").alias("msisdn"),
            "last_updated_file",
            parse_amount(F.col("tien")).alias("tien"),
        )
        .groupBy("msisdn", "last_updated_file")
        .agg(F.sum("tien").alias("amount"))
        .select("msisdn", "last_updated_file", bill_month(F.col("last_updated_file")).alias("month"), "amount")
    )


def _part(cond: Column, value: Column) -> Column:
    """``value`` on rows meeting ``cond``; 0 elsewhere, so the part's sum is NULL only when all values are."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0.0)))


def _voice_charges(voice_charges: DataFrame, month: Column) -> DataFrame:
    t = F.col("activity_type")
    core = F.col("core")
    promo = F.col("promo")
    other = t.isNotNull() & ~t.isin(CALL_ATTEMPT, SMS_ORIGINATING)
    return (
        voice_charges.select(
            F.col("a_subs").alias("msisdn"),
            month.alias("month"),
            "activity_type",
            parse_amount(F.col("core_balance")).alias("core"),
            parse_amount(F.col("voice_and_sms_on_net")).alias("promo"),
        )
        .groupBy("msisdn", "month")
        .agg(
            F.sum(core).alias("voice_core"),
            _part(t == CALL_ATTEMPT, core).alias("call_core"),
            _part(t == SMS_ORIGINATING, core).alias("sms_core"),
            _part(other, core).alias("voice_other_core"),
            _part(t == CALL_ATTEMPT, promo).alias("call_promo"),
            _part(t == SMS_ORIGINATING, promo).alias("sms_promo"),
        )
    )


def monthly_voice_charges(voice_charges: DataFrame) -> DataFrame:
    """Per subscriber and ``yyyyMM``: core spend in total and for calls, SMS and other types; promo spend."""
    return _voice_charges(voice_charges, activity_month(F.col("activity_date")))


def monthly_voice_charges_compat(voice_charges: DataFrame) -> DataFrame:
    """As :func:`monthly_voice_charges` with month ``MM``, merging the same month of different years."""
    return _voice_charges(voice_charges, month_of_year(F.col("activity_date")))


def _data_charges(data_charges: DataFrame, month: Column) -> DataFrame:
    t = F.col("activity_type")
    core = F.col("core_balance")
    return (
        data_charges.select(F.col("a_subs").alias("msisdn"), month.alias("month"), "activity_type", "core_balance")
        .groupBy("msisdn", "month")
        .agg(
            F.sum(core).alias("data_core"),
            _part(t.isNotNull() & (t != UNIT_BASED), core).alias("data_other_core"),
        )
    )


def monthly_data_charges(data_charges: DataFrame) -> DataFrame:
    """Per subscriber and ``yyyyMM`` of the ingest day key: core data spend and its non unit-based part.

    ``data_charges`` are ingested rows (see ``ingest_data_charges``).
    """
    return _data_charges(data_charges, activity_month(F.col("activity_date")))


def monthly_data_charges_compat(data_charges: DataFrame) -> DataFrame:
    """As :func:`monthly_data_charges` with month ``MM``; the fallback day gives ``00``."""
    return _data_charges(data_charges, month_of_year(F.col("activity_date")))


def combine_charges(voice: DataFrame, data: DataFrame) -> DataFrame:
    """Full outer merge of monthly voice and data charges on (msisdn, month).

    Both sides are already hash-partitioned on the join keys by their
    aggregates, so the merge adds no shuffle of its own.
    """
    return voice.join(data, ["msisdn", "month"], "full").select(
        "msisdn", "month", *VOICE_CHARGE_COLUMNS, *DATA_CHARGE_COLUMNS
    )


def spend_bands(combined: DataFrame, edges: list[float] | None = None) -> DataFrame:
    """Adds ``core_total`` (voice + data core), ``other_total`` and the spend ``band``; NULL sides count 0."""
    core_total = F.coalesce(F.col("voice_core"), F.lit(0.0)) + F.coalesce(F.col("data_core"), F.lit(0.0))
    other_total = F.coalesce(F.col("voice_other_core"), F.lit(0.0)) + F.coalesce(
        F.col("data_other_core"), F.lit(0.0)
    )
    with_totals = combined.withColumn("core_total", core_total).withColumn("other_total", other_total)
    return with_totals.withColumn("band", spend_band(F.col("core_total"), edges))


def balance_account_ledger(raw_data_charges: DataFrame, account_names: dict[str, str] = BALANCE_ACCOUNTS) -> DataFrame:
    """Monthly movements on every balance account found in the packed balances, listed by ingest or not.

    ``account_names`` only names accounts; one that it lacks is reported with a
    NULL name. Entries are summed per subscriber first, which gives the distinct
    subscribers without a second pass.
    """
    entry = F.col("entry")
    per_subscriber = (
        raw_data_charges.select(
            "a_subs",
            activity_month(day_key_from_begin_date(F.col("begin_date"))).alias("month"),
            F.explode(balance_entries(F.col("balances_info"))).alias("entry"),
        )
        .where(entry["nonempty"])
        .groupBy("month", entry["account"].alias("account"), "a_subs")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(~entry["valid"]).alias("unreadable"),
            F.sum(entry["amount"]).alias("amount"),
        )
    )
    name = F.lit(None).cast("string")
    for account, label in account_names.items():
        name = F.when(F.col("account") == account, F.lit(label)).otherwise(name)
    return (
        per_subscriber.groupBy("month", "account")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("unreadable").alias("unreadable"),
            F.sum("amount").alias("amount"),
            F.count("a_subs").alias("subscribers"),
        )
        .select("month", "account", name.alias("account_name"), "entries", "unreadable", "amount", "subscribers")
    )
