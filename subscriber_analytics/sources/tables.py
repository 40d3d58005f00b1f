"""Source tables: their fixed schemas and how to read them.

Every feed column is text. The schemas are fixed in code so that a reader never
infers types from data, and an ingest job binds columns by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


SUBSCRIBER_COLUMNS = [
    "msisdn", "update_time", "address", "birthday", "idnumber", "msisdn_type",
    "name", "placeofissue", "registdate", "sex", "status", "type",
]
DEVICE_COLUMNS = [
    "msisdn", "update_time", "support_2g", "support_3g", "brand", "cam_resolution", "data_support",
    "device_category", "display_resolution", "imei", "imsi", "last_configuration", "last_detection",
    "model_device", "msisdn_type", "os_brand", "os_name", "os_version", "ota_support", "weight",
]
DATA_CHARGE_COLUMNS = [
    "a_subs", "begin_date", "in_type", "activity_type", "accumulators_info", "b_subs", "b_subs_org",
    "b_subs_org_type", "b_subs_type", "balances_info", "cell_id", "charge_item_id", "description",
    "end_date", "fund_usage_type", "msg_type", "ocs_comment", "psa_subs_type", "session_id",
    "spending_limits_info", "unit_type_id", "usage",
]

SCHEMAS: dict[str, StructType] = {
    "subscribers": _text_schema(SUBSCRIBER_COLUMNS),
    "devices": _text_schema(DEVICE_COLUMNS),
    "raw_data_charges": _text_schema(DATA_CHARGE_COLUMNS),
    "line_status": _text_schema(["so_tb", "ma_tinh", "trang_thai", "goi_di", "goi_den", "last_updated_file"]),
    "billing": _text_schema(["ma_tb", "tien", "last_updated_file"]),
    "calls": _text_schema(
        ["a_subs", "b_subs", "activity_date", "start_time", "call_type", "b_subs_type", "call_duration", "lac",
         "cell_id"]
    ),
    "data_sessions": _text_schema(["a_subs", "activity_date", "apn", "downlink", "uplink", "duration"]),
    "voice_charges": _text_schema(
        ["a_subs", "b_subs", "activity_date", "activity_type", "core_balance", "voice_and_sms_on_net",
         "charge_item_id"]
    ),
    "signalling": StructType(
        [
            StructField("event_id", LongType(), True),
            StructField("imsi", StringType(), True),
            StructField("ts", TimestampType(), True),
            StructField("message", StringType(), True),
            StructField("tmsi", StringType(), True),
            StructField("lac", StringType(), True),
            StructField("cell", StringType(), True),
        ]
    ),
    "cells": StructType(
        [
            StructField("lac", StringType(), True),
            StructField("cell", StringType(), True),
            StructField("province", StringType(), True),
            StructField("lat", DoubleType(), True),
            StructField("lon", DoubleType(), True),
        ]
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` source tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table of ``source_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


class Tables:
    """Lazy access to the source tables of one folder: ``Tables(spark, d).calls``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)


def scan_source(
    spark: SparkSession, fmt: str, options: dict[str, str], columns: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read named columns of an external table, in the given order, with no row filter.

    Names match ignoring case. A name missing from the source fails here, while
    the plan is being built and before any row is read.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"source lacks columns {missing}; it has {df.columns}")
    return df.select(*[F.col(f"`{by_lower[c.lower()]}`").alias(c) for c in columns])


def scan_warehouse(df: DataFrame, year: str | None = None, day_column: str = "activity_date") -> DataFrame:
    """Rows of an activity table, optionally those whose day text starts with ``year``.

    ``startswith`` reaches the Parquet reader as a pushed filter and prunes day
    partitions, where ``substring(...) = year`` would not be pushed.
    """
    if year is None:
        return df
    return df.where(F.col(day_column).startswith(year))
