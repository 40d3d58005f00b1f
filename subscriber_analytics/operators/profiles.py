"""Current and historical subscriber profiles and handsets.

"Latest" is an aggregate (``max`` of a struct whose first fields are the
ordering keys), which Spark computes partially on each task, so a number with
many versions never needs its rows gathered and sorted in one place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import version_time
from ..sources.tables import DEVICE_COLUMNS, SUBSCRIBER_COLUMNS
from ..sources.warehouse import check_identifier

PROFILE_OUTPUT = SUBSCRIBER_COLUMNS + ["version_time"]


def with_version_time(subscribers: DataFrame) -> DataFrame:
    """Adds the parsed profile ``version_time``."""
    return subscribers.withColumn("version_time", version_time(F.col("update_time")))


def _best_profile(df: DataFrame, keys: list[str]) -> DataFrame:
    """Greatest (version_time, 12 columns in order) per ``keys``; NULL sorts lowest."""
    order = F.struct(F.col("version_time").alias("_vt"), *[F.col(c).alias(f"_{i}") for i, c in
                                                              enumerate(SUBSCRIBER_COLUMNS)])
    best = df.groupBy(*keys).agg(F.max(order).alias("_best"))
    return best.select(
        *[F.col(f"_best._{i}").alias(c) for i, c in enumerate(SUBSCRIBER_COLUMNS)],
        F.col("_best._vt").alias("version_time"),
    )


def latest_subscriber_profile(subscribers: DataFrame) -> DataFrame:
    """The latest profile version of every number, with its ``version_time``."""
    return _best_profile(with_version_time(subscribers), ["msisdn"])


def merge_profiles(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current profiles after a batch of profile rows: per number the higher-ranked of the two.

    ``current`` has the columns of :func:`latest_subscriber_profile`; ``batch``
    has raw profile rows. Merging the same batch twice changes nothing.
    """
    incoming = with_version_time(batch).select(*PROFILE_OUTPUT)
    return _best_profile(current.select(*PROFILE_OUTPUT).unionByName(incoming), ["msisdn"])


def subscriber_profile_history(subscribers: DataFrame) -> DataFrame:
    """Validity intervals of each number's profile versions, one row per distinct version time."""
    versions = _best_profile(
        with_version_time(subscribers).where(F.col("version_time").isNotNull()), ["msisdn", "version_time"]
    )
    w = Window.partitionBy("msisdn").orderBy("version_time")
    valid_to = F.lead("version_time").over(w)
    return versions.select(
        "msisdn",
        F.col("version_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "registdate",
        "msisdn_type",
        "status",
        "type",
        "name",
        "address",
    )


LATEST_DEVICE_OUTPUT = [
    "msisdn", "update_time", "brand", "model_device", "device_category", "os_name", "os_version", "imei", "imsi",
    "support_3g",
]


def latest_device_per_subscriber(devices: DataFrame) -> DataFrame:
    """Each number's most recent handset row: greatest version time, then last detection, imei, all columns."""
    order = F.struct(
        version_time(F.col("update_time")).alias("_vt"),
        F.col("last_detection").alias("_ld"),
        F.col("imei").alias("_imei"),
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(DEVICE_COLUMNS)],
    )
    best = devices.groupBy("msisdn").agg(F.max(order).alias("_best"))
    return best.select(
        *[F.col(f"_best._{DEVICE_COLUMNS.index(c)}").alias(c) for c in LATEST_DEVICE_OUTPUT]
    )


PROFILE_BUCKETS = 64
_BUCKETS_PROPERTY = "profile.buckets"


def profile_bucket(msisdn: F.Column, buckets: int = PROFILE_BUCKETS) -> F.Column:
    """Partition of the current-profile table that holds a number."""
    return F.pmod(F.xxhash64(msisdn), F.lit(buckets)).cast("int")


def create_profile_table(spark, table: str, location: str, buckets: int = PROFILE_BUCKETS) -> str:
    """An empty current-profile table partitioned by :func:`profile_bucket`.

    ``buckets`` is kept with the table. A merge rewrites whole buckets, so
    choose it such that a bucket is a file or two.
    """
    check_identifier(table)
    cols = ", ".join(
        [f"`{c}` string" for c in SUBSCRIBER_COLUMNS] + ["`version_time` timestamp", "`bucket` int"]
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY (bucket) "
              f"LOCATION '{location}' TBLPROPERTIES ('{_BUCKETS_PROPERTY}' = '{int(buckets)}')")
    return table


def upsert_profiles(batch: DataFrame, table: str) -> None:
    """Merge a batch of raw profile rows into the current-profile ``table``.

    Only the partitions holding numbers of the batch are read and merged (a
    number keeps the higher-ranked of its current row and the batch's best row).
    The merged partitions are written to a new folder of their own, and then
    each partition is pointed at its new files. A run stopped at any point
    leaves every partition whole, old or new, and applying the batch again gives
    the same table. Replaced files stay for readers that still use them; remove
    them as the warehouse's retention allows.
    """
    spark = batch.sparkSession
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {check_identifier(table)}").collect()}
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{_BUCKETS_PROPERTY}')").first()["value"])
    bucket = profile_bucket(F.col("msisdn"), buckets)
    incoming = with_version_time(batch).select(*PROFILE_OUTPUT, bucket.alias("bucket"))
    # At most one row per bucket.
    touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    current = spark.table(table).where(F.col("bucket").isin(touched))
    merged = _best_profile(current.unionByName(incoming), ["msisdn"]).withColumn("bucket", bucket)
    written = f"{details['Location'].rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(written)
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for n in touched:
        place = f"PARTITION (bucket = {n})"
        change = f"{place} SET LOCATION" if f"bucket={n}" in known else f"ADD {place} LOCATION"
        spark.sql(f"ALTER TABLE {table} {change} '{written}/bucket={n}'")


def read_profile_table(spark, table: str) -> DataFrame:
    """The current-profile table without its bucket column."""
    return spark.table(table).select(*PROFILE_OUTPUT)
