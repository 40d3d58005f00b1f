"""Phone-number spellings, per-number counts and heavy callers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric_text import canonical_number, digits_only
from .usage import CALL_OUT, SMS_OUT


def consolidate_numbers(df: DataFrame, column: str) -> DataFrame:
    """One row per canonical number of ``column`` (NULL included): rows, distinct spellings, digits-only flag."""
    raw = F.col(column)
    return (
        df.select(canonical_number(raw).alias("number"), raw.alias("_raw"))
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_raw").alias("spellings"))
        .withColumn("digits_only", digits_only(F.col("number")))
    )


# Key column of each feed, in the order the per-table counts are reported.
KEY_COLUMNS = [
    ("subscribers", "msisdn"),
    ("devices", "msisdn"),
    ("line_status", "so_tb"),
    ("billing", "ma_tb"),
    ("calls", "a_subs"),
    ("data_sessions", "a_subs"),
    ("voice_charges", "a_subs"),
    ("data_charges", "a_subs"),
]


def subscriber_key_unification(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every canonical number across the feeds with its spelling count and row count per feed.

    ``feeds`` maps each name of :data:`KEY_COLUMNS` to its table. The key
    columns are stacked into one narrow (table, raw) table and aggregated once.
    """
    stacked = None
    for i, (name, col) in enumerate(KEY_COLUMNS):
        part = feeds[name].select(F.lit(i).alias("_t"), F.col(col).alias("_raw"))
        stacked = part if stacked is None else stacked.unionByName(part)
    keyed = stacked.select("_t", "_raw", canonical_number(F.col("_raw")).alias("number")).where(
        F.col("number").isNotNull()
    )
    # Count per (number, raw, table) first so a hot number shuffles few rows.
    per_spelling = keyed.groupBy("number", "_raw", "_t").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("number").agg(
        F.countDistinct("_raw").alias("spellings"),
        *[
            F.coalesce(F.sum(F.when(F.col("_t") == i, F.col("n"))), F.lit(0)).cast("long").alias(f"{name}_rows")
            for i, (name, _) in enumerate(KEY_COLUMNS)
        ],
    )


def caller_counts(calls: DataFrame) -> DataFrame:
    """Switch records per canonical caller number (the NULL number included)."""
    return (
        calls.select(canonical_number(F.col("a_subs")).alias("number"))
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def top_callers(calls: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` numbers with the most switch records and their share of all records.

    The total is a scalar subquery over the same per-number counts, so the
    calls table is scanned and shuffled once. The top ``n`` is taken per
    partition and merged, never sorting all numbers.
    """
    counts = caller_counts(calls)
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.where(F.col("number").isNotNull()).orderBy(F.col("rows").desc(), F.col("number").asc()).limit(n)
    w = Window.orderBy(F.col("rows").desc(), F.col("number").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "number",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def heavy_hitter_numbers(calls: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Canonical callers with at least ``min_share`` of all records that have a canonical caller.

    Counts are exact. The map-side partial aggregate turns the scan into one
    row per (task, number) before the shuffle, and the total reuses the same
    aggregate, so the feed is read once.
    """
    counts = caller_counts(calls).where(F.col("number").isNotNull())
    total = counts.agg(F.sum("rows")).scalar()
    share = F.col("rows") / total
    return counts.where(share >= min_share).select("number", share.alias("share_estimate"))


def approx_distinct_contacts(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct numbers each canonical caller called or texted.

    DataSketches HLL sketches keep an exact list for small counts and switch to
    registers only for large ones, so the many light callers cost a few bytes
    each, and a bulk sender's sketch merges map-side instead of shuffling all of
    its contacts.
    """
    rows = calls.where(F.col("call_type").isin(CALL_OUT, SMS_OUT)).select(
        canonical_number(F.col("a_subs")).alias("number"), canonical_number(F.col("b_subs")).alias("contact")
    )
    return (
        rows.where(F.col("number").isNotNull() & F.col("contact").isNotNull())
        .groupBy("number")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("contact", lg_config_k)).cast("double").alias("contacts_estimate"))
    )
