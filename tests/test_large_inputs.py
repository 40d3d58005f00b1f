"""Cases that once went wrong on long chains, large ids, odd months and partitioned writes. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators import graph, network
from subscriber_analytics.plans import jobs, reports
from subscriber_analytics.sources import warehouse


def test_long_chain_is_one_component(spark):
    calls = spark.createDataFrame([(f"{i:05d}", f"{i + 1:05d}") for i in range(1000)] + [("x", "x")], "src string, dst string")
    found = {r["number"]: r["component"] for r in graph.connected_components(calls).collect()}
    assert found.pop("x") == "x"
    assert len(found) == 1001 and set(found.values()) == {"00000"}


def test_links_of_a_hub_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_LINKS", 50)
    # Every number but 7 was called by 0, every tenth also by 7, which only these link to 0.
    calls = spark.range(8, 2008).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    calls = calls.unionByName(calls.where("b % 10 = 0").withColumn("a", F.lit(7).cast("long"))).repartition(8)
    joined = []
    join = graph._with_smallest

    def watched(links, nodes, end):
        joined.append(join(links, nodes, end))
        return joined[-1]

    monkeypatch.setattr(graph, "_with_smallest", watched)
    found = {r["node"]: r["component"] for r in graph.link_components(calls).collect()}
    assert found == dict.fromkeys([0, 7, *range(8, 2008)], 0)
    for links in joined[::2]:
        parts = [r["count"] for r in links.where("lo = 0").groupBy(F.spark_partition_id()).count().collect()]
        assert max(parts) < sum(parts) / 2


def test_trace_keeps_large_ids_and_repeated_hours(spark):
    # 02:30 on 29 October 2017 occurs twice in Berlin.
    first = dt.datetime(2017, 10, 29, 0, 30, tzinfo=dt.timezone.utc)
    ids = [2**53 + 1, 2**53 + 2, 2**53 + 3]
    rows = [(i, "imsi", first + dt.timedelta(hours=n), "BSSAP_PAGING", "aa", "P", 10.0, 100.0) for n, i in enumerate(ids)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        located = spark.createDataFrame(
            rows, "event_id long, imsi string, ts timestamp, message string, tmsi string, province string, lat double, lon double"
        )
        kept = network.clean_location_traces(located).select("event_id", F.unix_micros("ts").alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(r["event_id"], r["us"]) for r in kept} == {(r[0], int(r[2].timestamp()) * 10**6) for r in rows}


def test_band_transitions_leave_out_months_that_are_none(spark):
    months = spark.createDataFrame(
        [("a", "201701", 1), ("a", "201702", 2), ("a", "abcd12", 3), ("b", "201713", 1)], "msisdn string, month string, band int"
    )
    assert [tuple(r) for r in reports.spend_band_transitions(months).collect()] == [("201701", 1, 2, 1)]


def test_partitioned_write_makes_few_files_and_keeps_empty_days(spark):
    rows = spark.range(0, 5000, 1, 16).select("id", F.when(F.col("id") % 50 == 0, "").otherwise((F.col("id") % 50).cast("string")).alias("day"))
    table, folder = warehouse.unique_table_name("few_files"), warehouse.new_work_dir(spark, "few_files")
    warehouse.create_partitioned_table(spark, table, rows.schema, folder, "day")
    warehouse.append_partitioned(rows, table)
    back = warehouse.read_partitioned(spark, table)
    assert back.where("day = ''").count() == 100 and back.where("day is null").count() == 0
    files = [f for _, _, names in os.walk(folder.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    assert len(files) <= 100


def test_backup_and_column_names_follow_the_files(spark, tmp_path):
    spark.createDataFrame([("84911", "new")], "msisdn string, added_later string").write.parquet(str(tmp_path / "subscribers.parquet"))
    assert jobs.backup_table(spark, str(tmp_path)).columns == ["msisdn", "added_later"]
