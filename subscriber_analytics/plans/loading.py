"""Loads into lasting warehouse tables, and typed copies of them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.balances import BALANCE_ACCOUNTS
from ..operators import ingest
from ..operators.typed import typed_table, unread_texts
from ..sources.tables import DATA_CHARGE_COLUMNS, DEVICE_COLUMNS, SUBSCRIBER_COLUMNS, scan_source
from ..sources.warehouse import append_partitioned, check_identifier, materialize, read_partitioned

FEEDS: dict[str, tuple[list[str], Callable[..., DataFrame]]] = {
    "subscribers": (SUBSCRIBER_COLUMNS, ingest.ingest_subscribers),
    "devices": (DEVICE_COLUMNS, ingest.ingest_devices),
    "data_charges": (DATA_CHARGE_COLUMNS, ingest.ingest_data_charges),
}


def read_feed(
    spark: SparkSession, feed: str, fmt: str, options: dict[str, str], accounts: dict[str, str] = BALANCE_ACCOUNTS
) -> DataFrame:
    """Warehouse rows of ``feed`` (a key of :data:`FEEDS`) from any source that Spark reads.

    ``accounts`` maps the balance accounts of data charges to the names of their totals.
    """
    columns, to_rows = FEEDS[feed]
    raw = scan_source(spark, fmt, options, columns)
    return to_rows(raw, accounts) if feed == "data_charges" else to_rows(raw)


def _day_counts(table: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    total = sum((F.sum(c) for c in totals), F.lit(0.0)) if totals else F.lit(None).cast("double")
    return table.groupBy("activity_date").agg(F.count(F.lit(1)).alias("rows"), total.alias("account_total"))


def load_feeds(batches: dict[str, DataFrame], tables: dict[str, str], accounts: dict[str, str] = BALANCE_ACCOUNTS) -> DataFrame:
    """Append each feed's rows to its existing table; per feed and day, the rows before and after and the account total.

    Columns are matched by name, and rows from earlier loads stay as they are.
    Running a load again appends it again; ``ingest.reload_data_charge_days``
    replaces whole days instead.
    """
    report = None
    for feed, rows in batches.items():
        spark, table = rows.sparkSession, check_identifier(tables[feed])
        before = materialize(_day_counts(read_partitioned(spark, table)).select("activity_date", F.col("rows").alias("rows_before")))
        append_partitioned(rows, table)
        spark.catalog.refreshTable(table)
        after = _day_counts(read_partitioned(spark, table), list(accounts.values()) if feed == "data_charges" else ())
        days = after.join(before, "activity_date", "left").select(
            F.lit(feed).alias("table_name"),
            "activity_date",
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.col("rows").alias("rows_after"),
            "account_total",
        )
        report = days if report is None else report.unionByName(days)
    return report


def type_tables(tables: dict[str, DataFrame], write: Callable[[str, DataFrame], None], rejected_name: str = "rejected_texts") -> DataFrame:
    """Write a typed copy of every table and one table of all texts that could not be read; counts per typed column.

    ``write`` takes a table name and its rows. Rejected texts are stored once
    each, with table and column name and the number of rows that hold them.
    """
    found = None
    for name, df in tables.items():
        write(name, typed_table(df))
        texts = unread_texts(df).withColumn("table_name", F.lit(name))
        found = texts if found is None else found.unionByName(texts)
    found = materialize(found)
    write(rejected_name, found.where(F.col("text").isNotNull()).select("table_name", "column_name", "text", "rows"))
    rejected = F.col("text").isNotNull()
    return found.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.sum("converted").alias("converted"),
        F.coalesce(F.sum(F.when(rejected, F.col("rows"))), F.lit(0)).alias("rejected"),
        F.count_if(rejected).alias("rejected_values"),
    )
