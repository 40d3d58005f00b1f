"""Ingest jobs: raw feeds to warehouse rows with a text day key.

Ingest never filters or de-duplicates: one row in gives one row out. All work is
a projection, so there is no shuffle; the only shuffle happens when the writer
clusters rows by the day partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.balances import BALANCE_ACCOUNTS, balance_scan
from ..functions.dates import day_key_from_begin_date, day_key_from_update_time
from ..functions.text import is_digits, strip_control
from ..sources.tables import DATA_CHARGE_COLUMNS, DEVICE_COLUMNS, SUBSCRIBER_COLUMNS
from ..sources.warehouse import replace_partitions


def _as_text(df: DataFrame, columns: list[str]) -> list:
    return [F.col(c).cast("string").alias(c) for c in columns]


def ingest_subscribers(raw: DataFrame) -> DataFrame:
    """The 12 profile columns as text plus ``activity_date`` from ``update_time``."""
    return raw.select(
        *_as_text(raw, SUBSCRIBER_COLUMNS),
        day_key_from_update_time(F.col("update_time").cast("string")).alias("activity_date"),
    )


def ingest_devices(raw: DataFrame) -> DataFrame:
    """The 20 handset columns as text plus ``activity_date`` from ``update_time``."""
    return raw.select(
        *_as_text(raw, DEVICE_COLUMNS),
        day_key_from_update_time(F.col("update_time").cast("string")).alias("activity_date"),
    )


def spread_for_row_work(df: DataFrame) -> DataFrame:
    """Spread a batch input read in fewer partitions than the cluster has cores.

    The balance fold is per-row work that runs outside generated code; an input
    of a few large row groups would leave most cores idle. Inputs that already
    have at least one partition per core (any large table) are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def ingest_data_charges(raw: DataFrame, accounts: dict[str, str] = BALANCE_ACCOUNTS) -> DataFrame:
    """The 22 charging columns, a total for each of ``accounts`` unpacked from ``balances_info``, and the day key."""
    raw = spread_for_row_work(raw)
    scanned = raw.select(
        *_as_text(raw, DATA_CHARGE_COLUMNS),
        balance_scan(F.col("balances_info"), accounts).alias("_scan"),
    )
    return scanned.select(
        *DATA_CHARGE_COLUMNS,
        *[F.col(f"_scan.{name}").alias(name) for name in accounts.values()],
        day_key_from_begin_date(F.col("begin_date")).alias("activity_date"),
    )


def data_charge_reasons(raw: DataFrame) -> DataFrame:
    """Adds ``reasons``: sorted codes for rows whose day key or balances cannot be read.

    ``bad_day``: the stripped ``begin_date`` is NULL, shorter than 8 characters, or
    its first 8 are not a real ``yyyyMMdd`` date. ``no_balances``: NULL or empty
    ``balances_info``. ``balance_stopped``: the balance scan stopped early.
    ``bad_number``: ``a_subs`` is not all ASCII digits.
    """
    day = F.substring(strip_control(F.col("begin_date")), 1, 8)
    real_day = day.rlike(r"\A[0-9]{8}\z") & F.try_to_date(day, "yyyyMMdd").isNotNull()
    bad_day = F.coalesce(~real_day, F.lit(True))
    no_balances = F.col("balances_info").isNull() | (F.col("balances_info") == "")
    stopped = balance_scan(F.col("balances_info"))["stopped"]
    bad_number = ~F.coalesce(is_digits(F.col("a_subs")), F.lit(False))
    codes = F.array(
        F.when(bad_day, F.lit("bad_day")),
        F.when(no_balances, F.lit("no_balances")),
        F.when(stopped, F.lit("balance_stopped")),
        F.when(bad_number, F.lit("bad_number")),
    )
    return raw.withColumn("reasons", F.array_sort(F.array_compact(codes)))


def reload_data_charge_days(rows: DataFrame, table: str) -> None:
    """Replace the day partitions of the warehouse ``table`` that ingested ``rows`` touch; other days stay.

    Safe to re-run, including after a run that stopped half way: whole day
    partitions are swapped at commit.
    """
    replace_partitions(rows, table)
