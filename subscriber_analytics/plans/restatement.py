"""Late data charges: append them to the lasting warehouse table and show which published figures change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import activity_month
from ..operators.ingest import ingest_data_charges
from ..sources.joins import broadcast_if_small
from ..sources.tables import DATA_CHARGE_COLUMNS, scan_source
from ..sources.warehouse import append_partitioned, materialize, read_partitioned
from .reports import charge_segments_of_ingested

# Beyond so many months, most of them misread, the months are joined instead of listed.
MAX_LISTED_MONTHS = 1_000

SEGMENT = ["province", "reg_year", "month", "band"]


def read_data_charges(spark: SparkSession, fmt: str, options: dict[str, str], from_day: str = "") -> DataFrame:
    """Ingested data charges of any source that Spark reads, with day keys from ``from_day`` on (text order)."""
    rows = ingest_data_charges(scan_source(spark, fmt, options, DATA_CHARGE_COLUMNS))
    return rows.where(F.col("activity_date") >= from_day)


def append_and_restate(
    batch: DataFrame, table: str, voice_charges: DataFrame, line_status: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Append ingested rows to the data charge ``table``; charge segments of the months they touch, before and after.

    Both reports use the account totals stored in the table and read only the
    touched months. Running the same batch again appends it again; a batch that
    may repeat belongs in ``reload_data_charge_days``.
    """
    spark = batch.sparkSession
    month = activity_month(F.col("activity_date"))
    months = materialize(batch.select(month.alias("_month")).distinct())
    few = [r["_month"] for r in months.limit(MAX_LISTED_MONTHS + 1).collect()]

    def touched(rows: DataFrame) -> DataFrame:
        if len(few) <= MAX_LISTED_MONTHS:  # a list of months leaves out the other day partitions unread
            return rows.where(month.isin(few))
        return rows.join(broadcast_if_small(months), month == F.col("_month"), "left_semi")

    def segments() -> DataFrame:
        voice, data = touched(voice_charges), touched(read_partitioned(spark, table))
        return charge_segments_of_ingested(voice, data, line_status, subscribers).select(
            *SEGMENT, "subscribers", "core_total"
        )

    before = materialize(segments())
    append_partitioned(batch, table)
    spark.catalog.refreshTable(table)
    sides = before.withColumn("late", F.lit(False)).unionByName(segments().withColumn("late", F.lit(True)))

    def total(column: str, late: bool) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("late") == late, F.col(column))), F.lit(0))

    return sides.groupBy(*SEGMENT).agg(
        total("subscribers", False).alias("subscribers_before"),
        total("subscribers", True).alias("subscribers_after"),
        total("core_total", False).alias("core_before"),
        total("core_total", True).alias("core_after"),
    )
