"""Top-k per group without sorting a whole hot group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    salt_of: Column,
    rank_name: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ranks are unique when ``order`` is total).

    First each group is split into ``salt_buckets`` sub-groups by a hash of
    ``salt_of`` and the top ``n`` of every sub-group is kept; the global top
    ``n`` of a group is always among those candidates. The second ranking then
    sorts at most ``n * salt_buckets`` rows per group, so a group holding a
    large share of the rows is spread over many tasks. ``salt_of`` must be a
    column of the rows (not a generated id) so that a retried task salts the
    same way.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= n)
