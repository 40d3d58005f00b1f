"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each pass looks closer at fewer documents. The first reads only lengths, the
second hashes the first characters of documents whose length repeats, and only
documents whose length and prefix hash both repeat have their whole text
hashed. Everything is a built-in Spark expression.

What survives a pass is passed on as a set of hash buckets of at most
``filter_buckets`` numbers, so the broadcast has a fixed size bound. A bucket
shared by chance only means that one more document is hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.joins import join_groups
from ..sources.warehouse import materialize
from .text import ROW_KEY, ascii_lower, column, one_row_each, read_table, with_row_key


def _repeated(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Hash buckets of the keys that more than one row has: at most ``buckets`` rows."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return F.broadcast(repeated.select(_bucket(keys, buckets).alias("bucket")).distinct())


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _compared(
    docs: DataFrame, id_column: str, text_column: str, prefix_chars: int, filter_buckets: int, extra: dict[str, Column]
) -> DataFrame:
    """(id, same, extra columns) of every row; rows with equal texts are equal in ``same``."""
    text = F.coalesce(column(text_column), F.lit(""))
    rows = docs.select(
        column(id_column).alias("id"),
        text.alias("body"),
        F.octet_length(text).alias("length"),
        *[c.alias(f"extra_{i}") for i, c in enumerate(extra.values())],
    )
    lengths = _repeated(rows, ["length"], filter_buckets)
    same_length = rows.withColumn("bucket", _bucket(["length"], filter_buckets)).join(lengths, "bucket", "left_semi")
    prefix = F.xxhash64(ascii_lower(F.substring("body", 1, prefix_chars)))
    prefixes = _repeated(same_length.withColumn("prefix", prefix), ["length", "prefix"], filter_buckets)
    surviving = (
        rows.withColumn("prefix", prefix)
        .withColumn("bucket", _bucket(["length", "prefix"], filter_buckets))
        .join(prefixes.withColumn("again", F.lit(True)), "bucket", "left")
    )
    # A document that does not survive is alone with its length and prefix hash, so these identify its text.
    full = F.when(F.col("again"), F.sha2(ascii_lower(F.col("body")), 256)).otherwise(
        F.concat_ws(":", "length", "prefix")
    )
    return materialize(surviving.select("id", full.alias("same"), *[f"extra_{i}" for i in range(len(extra))]))


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix_chars: int = 256,
    filter_buckets: int = 1 << 20,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept) and the ``extra`` columns.

    Texts are equal when identical after folding A-Z; a null text counts as
    empty. Of equal texts the row with the largest id is kept; a null id is
    kept only if all are null. A row repeated with its id counts in
    ``group_size`` each time, and every copy of the largest id is marked kept.
    An empty table gives an empty result. ``extra`` maps names to expressions
    over the columns of ``docs``.
    """
    hashed = _compared(docs, id_column, text_column, prefix_chars, filter_buckets, extra or {})
    groups = hashed.groupBy("same").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return join_groups(hashed, groups, "same").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col(f"extra_{i}").alias(name) for i, name in enumerate(extra or {})],
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text, that of the largest id, all columns unchanged.

    Of rows that also share the id one stays, and a text whose ids are all null keeps one too.
    """
    hashed = _compared(with_row_key(docs), id_column, text_column, 256, 1 << 20, {ROW_KEY: F.col(ROW_KEY)})
    chosen = hashed.groupBy("same").agg(F.max(F.struct("id", F.col("extra_0").alias(ROW_KEY))).alias("kept"))
    return one_row_each(docs, chosen.select(f"kept.{ROW_KEY}"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the whole documents table, with the SHA-256 of each folded text."""
    digest = F.sha2(ascii_lower(F.coalesce(F.col("text"), F.lit(""))), 256)
    return exact_duplicates(read_table(spark, folder, "documents"), extra={"text_sha256": digest})
