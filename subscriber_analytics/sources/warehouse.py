"""Warehouse tables: shared working folders, partitioned appends and partition replacement.

Warehouse tables are Parquet tables in the session catalog, partitioned by the
text day key ``activity_date``. Reading them through the catalog keeps the day
key a string (a digit-only partition folder read by path comes back as int).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COLUMN = "activity_date"
_IDENTIFIER = re.compile(r"\A([A-Za-z_][A-Za-z0-9_]*\.)?[A-Za-z_][A-Za-z0-9_]*\Z")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder under the warehouse
    directory is used, which is shared storage on a cluster. The choice is also
    registered as the checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def check_identifier(name: str) -> str:
    """Accept letters, digits and underscores with an optional schema prefix; reject anything else."""
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def create_partitioned_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_column: str = PARTITION_COLUMN,
) -> str:
    """Create (if absent) a Parquet catalog table at ``location`` partitioned by ``partition_column``."""
    check_identifier(table)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) LOCATION '{location}'"
    )
    return table


def _in_target_order(df: DataFrame, target_columns: list[str]) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in target_columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"rows lack target columns {missing}")
    return df.select(*[f"`{by_lower[c.lower()]}`" for c in target_columns])


def _spread_partitions(df: DataFrame, table_columns: list[str]) -> DataFrame:
    """Bring the rows of each partition together before a partitioned write, at any size.

    Small partitions are merged into few files and large ones split over tasks,
    so the number of files follows the amount of data.
    """
    return df if df.isStreaming else df.hint("rebalance", F.col(f"`{table_columns[-1]}`"))


def read_partitioned(spark: SparkSession, table: str) -> DataFrame:
    """A partitioned warehouse table. Partition folders cannot hold empty text; the NULL they give becomes empty again."""
    rows = spark.table(check_identifier(table))
    return rows.withColumn(rows.columns[-1], F.coalesce(rows.columns[-1], F.lit("")))


def append_partitioned(df: DataFrame, table: str) -> None:
    """Append rows to a partitioned warehouse table, columns matched by name.

    ``insertInto`` is positional, so the rows are first put in the target's
    column order (partition column last). Re-running appends again.
    """
    spark = df.sparkSession
    target = spark.table(check_identifier(table)).columns
    _spread_partitions(_in_target_order(df, target), target).write.mode("append").insertInto(table)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay.

    Dynamic partition overwrite stages the new files and puts them in place when
    the job commits. A run stopped during that commit can leave a partition
    without its old rows, so ``df`` must hold all rows that its partitions are to
    have and come from elsewhere than the table; a re-run then completes it.
    """
    spark = df.sparkSession
    target = spark.table(check_identifier(table)).columns
    (
        _spread_partitions(_in_target_order(df, target), target)
        .write.option("partitionOverwriteMode", "dynamic")
        .insertInto(table, overwrite=True)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it with its lineage cut.

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for the action and again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
