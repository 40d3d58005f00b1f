"""Data-quality audits of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.balances import balance_scan
from ..functions.dates import activity_month, day_key_from_begin_date
from .ingest import spread_for_row_work


def duplicate_record_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, duplicate rows and the largest copy count of each table.

    Rows are grouped on all their columns (NULL equals NULL in grouping); map-side
    partial counts collapse copies before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            copies.agg(
                F.sum("_n").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.max("_n").alias("max_copies"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                "distinct_rows",
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
                F.coalesce(F.col("max_copies"), F.lit(0)).cast("long").alias("max_copies"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def balance_parse_audit(raw_data_charges: DataFrame) -> DataFrame:
    """Per month of the ingest day key: records, empty balances, stopped scans and entries lost after a stop."""
    b = F.col("balances_info")
    return (
        spread_for_row_work(raw_data_charges)
        .select(
            activity_month(day_key_from_begin_date(F.col("begin_date"))).alias("month"),
            (b.isNull() | (b == "")).alias("empty"),
            balance_scan(b).alias("_scan"),
        )
        .select("month", "empty", F.col("_scan.stopped").alias("stopped"), F.col("_scan.lost_entries").alias("lost"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("empty"), 1)).alias("empty_balances"),
            F.count(F.when(F.col("stopped"), 1)).alias("stopped"),
            F.sum(F.when(F.col("stopped"), F.col("lost")).otherwise(0)).cast("long").alias("lost_entries"),
        )
    )
