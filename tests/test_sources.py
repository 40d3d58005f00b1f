"""Source reading and ingest edge rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators.ingest import ingest_subscribers
from subscriber_analytics.sources.tables import SUBSCRIBER_COLUMNS, scan_source, table_path


def test_scan_source_matches_names_ignoring_case(spark, data_root):
    path = table_path(os.path.join(data_root, "sf0.01"), "raw_data_charges")
    df = scan_source(spark, "parquet", {"path": path}, ["USAGE", "a_subs", "Begin_Date"])
    assert df.columns == ["USAGE", "a_subs", "Begin_Date"]
    assert df.count() == spark.read.parquet(path).count()


def test_scan_source_rejects_missing_columns(spark, data_root):
    path = table_path(os.path.join(data_root, "sf0.01"), "raw_data_charges")
    with pytest.raises(ValueError):
        scan_source(spark, "parquet", {"path": path}, ["a_subs", "no_such_column"])


def test_update_time_as_timestamp(spark):
    # made-up profile rows whose update time is a timestamp rather than text
    rows = [("84910000001", dt.datetime(2017, 3, 15, 10, 0, 0)), ("84910000002", None)]
    df = spark.createDataFrame(rows, ["msisdn", "update_time"])
    for c in SUBSCRIBER_COLUMNS[2:]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = [(r.msisdn, r.update_time, r.activity_date) for r in ingest_subscribers(df).collect()]
    assert got == [("84910000001", "2017-03-15 10:00:00", "20170315"), ("84910000002", None, "20170000")]
