"""Joins that hold at any size: checked broadcasts, and groups that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count reads only ``df`` (a reference table), so the check costs one small
    scan. Beyond the bound the caller's join stays a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_groups(rows: DataFrame, groups: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """Join rows with one row per group, where a group may hold a large share of all rows.

    Spark splits a hot key only between two plain shuffles, and would otherwise
    reuse the partitions of the aggregate that made ``groups``.
    """
    return rows.join(groups.hint("rebalance"), keys, how)
