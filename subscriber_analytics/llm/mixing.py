"""Mix sources to target weights by hash thresholds, without sorting documents.

A document is chosen when the hash of its id is below its source's threshold.
The thresholds come from histograms of words by (source, hash bucket): the
bucket in which the budget runs out is split into finer buckets, and only
documents of that bucket are read again. The chosen documents of a smaller
budget are always among those of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.warehouse import materialize
from .text import ROW_KEY, WORD_PATTERN, column, read_table, with_row_key

BITS = 12
LEVELS = 3


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The targets add up to ``share`` times all sizes, divided by weight; the
    weights are dealt to the sources in code-point order, null last, again and
    again. No target exceeds ``max_epochs`` times its source's size; what is
    above goes to the other sources by weight. ``share`` may not exceed
    ``max_epochs``. The table that is ordered has one row per source.
    """
    if share > max_epochs:
        raise ValueError("share must not exceed max_epochs")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = materialize(
        totals.withColumn("weight", dealt).withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    )
    everything = sources.agg(F.sum("source_size")).first()[0] or 0
    full, level = -1, 0.0
    while True:
        # A source is full when its share by weight reaches what it may give at most.
        is_full = F.col("most") <= F.col("weight") * F.lit(level) if full >= 0 else F.lit(False)
        row = sources.agg(
            F.count(F.when(is_full, 1)).alias("full"),
            F.sum(F.when(is_full, F.col("most")).otherwise(0.0)).alias("given"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full, level = row["full"], (share * everything - row["given"]) / row["weight"]
    target = F.least(F.col("most"), F.col("weight") * F.lit(float(level)))
    return sources.select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, below): rows whose place is under ``below`` hold about the source's ``budget`` of words."""
    inside = rows
    found = budgets.select("source", F.lit(0).cast("long").alias("path"), "budget")
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        histogram = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("held"))
        upto = F.sum("held").over(Window.partitionBy("source").orderBy("bucket"))
        last = F.max("bucket").over(Window.partitionBy("source"))
        open_buckets = (
            histogram.withColumn("upto", upto)
            .withColumn("last", last)
            .join(found.select(F.col("source").alias("of"), "budget"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("upto") > F.col("budget")) | (F.col("bucket") == F.col("last")))
        )
        # The first bucket whose running total passes the budget; what lies before it is chosen whole.
        first = F.min_by(F.struct("bucket", "upto", "held", "budget"), "bucket").alias("b")
        found = materialize(
            open_buckets.groupBy("source").agg(first).select(
                "source",
                F.col("b.bucket").alias("path"),
                (F.col("b.budget") - F.col("b.upto") + F.col("b.held")).alias("budget"),
                F.col("b.held").alias("held"),
            )
        )
        if level < LEVELS:
            edge = found.select(F.col("source").alias("of"), "path")
            inside = rows.join(
                edge, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", shift) == F.col("path"))
            ).select("source", "place", "size")
    # The finest bucket is taken whole if that comes nearer to the budget than leaving it out.
    return found.select("source", (F.col("path") + (2 * F.col("budget") >= F.col("held")).cast("long")).alias("below"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    chosen_by: Column | None = None,
) -> DataFrame:
    """One row per document: (id, size, source, source_size, target, taken).

    ``size`` is the number of words (null text: 0). Every document of a source
    is taken as often as the target holds the whole source; the rest of the
    target is made of documents chosen by hash, so ``taken`` is a whole
    multiple of ``size``. Ids with equal hashes are chosen together; ``chosen_by``
    gives another text to hash. A null
    source is a source of its own; an empty table gives an empty result.
    """
    place = F.shiftrightunsigned(F.xxhash64(column(id_column).cast("string") if chosen_by is None else chosen_by), 64 - BITS * LEVELS)
    rows = materialize(
        docs.select(
            column(id_column).alias("id"),
            column(source_column).alias("source"),
            F.regexp_count(F.coalesce(column(text_column), F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            place.alias("place"),
        )
    )
    targets = source_targets(rows, weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plans = materialize(
        targets.withColumn("epochs", whole.cast("long")).withColumn(
            "budget", F.col("target") - F.col("epochs") * F.col("source_size")
        )
    )
    limits = _thresholds(rows, plans.select("source", "budget"))
    plans = plans.join(limits.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "target", "epochs", F.when(F.col("budget") > 0, F.col("below")).otherwise(0).alias("below")
    )
    times = F.col("epochs") + (F.col("place") < F.col("below")).cast("long")
    return rows.join(plans, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_column), "size", "source", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def repeat_to_mixture(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mixture takes them: left out, once, or repeated, all columns unchanged. Documents without words stay.

    Rows without an id are chosen by all their columns, and equal rows together.
    """
    chosen_by = F.coalesce(column(id_column).cast("string"), F.col(ROW_KEY).cast("string"))
    mixed = mix_sources(with_row_key(docs), ROW_KEY, chosen_by=chosen_by, **options)
    times = F.when(F.col("size") > 0, (F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    copies = mixed.select(ROW_KEY, times.alias("times")).where(F.col("times") > 0).dropDuplicates([ROW_KEY])
    document = F.struct(*[column(c) for c in docs.columns]).alias("document")
    joined = with_row_key(docs).select(document, ROW_KEY).join(copies, ROW_KEY)
    return joined.select("document", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mixture takes each document of the whole table."""
    return mix_sources(read_table(spark, folder, "documents"))
