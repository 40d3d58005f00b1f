"""Journeys, roaming, late charges, pseudonyms and whole-warehouse copies."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.functions.numeric_text import canonical_number
from subscriber_analytics.operators import partners, pseudonyms, travel
from subscriber_analytics.operators.ingest import ingest_data_charges
from subscriber_analytics.plans import jobs, reports, restatement
from subscriber_analytics.sources import jdbc, warehouse
from subscriber_analytics.sources.tables import Tables, table_path

from .compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_journeys_follow_each_trace_across_days(spark, data_root):
    kept = jobs.clean_location_traces(spark, os.path.join(data_root, "sf0.01"))
    traces = {}
    for r in sorted(kept.collect(), key=lambda r: (r.imsi, r.ts, r.event_id)):
        traces.setdefault(r.imsi, []).append(r)
    want = {}
    for imsi, trace in traces.items():
        for a, b in zip(trace, trace[1:]):
            if a.province != b.province:
                want.setdefault((b.ts.strftime("%Y%m%d"), a.province, b.province), []).append(imsi)
    assert want
    assert_same_rows(rows(travel.province_travel_flows(kept)), [(*k, len(v), len(set(v))) for k, v in want.items()])


def test_roaming_counts_from_the_moment_of_attachment(spark):
    # Made-up usage around one stay abroad: a second before it, at its start, and at the return home.
    calls = spark.createDataFrame(
        [("0911", "20171201", t, "MOC", "60") for t in ("095959", "100000", "235960", "120000")],
        "a_subs string, activity_date string, start_time string, call_type string, call_duration string",
    )
    data = spark.createDataFrame([("84911", " 20171201110000", "5.0")], "a_subs string, begin_date string, usage string")
    stays = spark.createDataFrame(
        [("+84911", dt.datetime(2017, 12, 1, 10), "45601"), ("84911", dt.datetime(2017, 12, 1, 10), "45204"),
         ("84911", dt.datetime(2017, 12, 1, 12), "45209")],
        "msisdn string, attached_at timestamp, network string",
    )
    assert rows(partners.roaming_usage(calls, data, stays)) == [("84911", "45601", "201712", 1, 0, 0, 60.0, 5.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_charges_restate_the_report(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    t = Tables(spark, source)
    ingested = ingest_data_charges(t.raw_data_charges)
    on_time = ingested.where(F.col("activity_date") < "20171201")
    table = warehouse.unique_table_name("late_charges_test")
    warehouse.create_partitioned_table(spark, table, ingested.schema, warehouse.new_work_dir(spark, table))
    warehouse.append_partitioned(on_time, table)
    late = restatement.read_data_charges(spark, "parquet", {"path": table_path(source, "raw_data_charges")}, "20171201")
    got = restatement.append_and_restate(late, table, t.voice_charges, t.line_status, t.subscribers).collect()

    months = {r[0] for r in late.select(F.substring("activity_date", 1, 6)).distinct().collect()}

    def report(data):
        df = reports.charge_segments_of_ingested(t.voice_charges, data, t.line_status, t.subscribers)
        return {(r.province, r.reg_year, r.month, r.band): (r.subscribers, r.core_total)
                for r in df.collect() if r.month in months}

    before, after = report(on_time), report(ingested)
    want = []
    for key in before.keys() | after.keys():
        (n0, c0), (n1, c1) = before.get(key, (0, 0.0)), after.get(key, (0, 0.0))
        want.append((*key, n0, n1, c0, c1))
    assert_same_rows([tuple(r) for r in got], want)
    assert spark.table(table).count() == ingested.count()


def test_pseudonyms_join_across_spellings_and_hide_numbers(spark):
    df = spark.createDataFrame([("0911", "x"), ("+84911", "x"), ("0912", None), ("", "y"), (None, "y")],
                               "a_subs string, lac string")
    first, again, other = (rows(pseudonyms.pseudonymise(df, key)) for key in (b"one", b"one", b"two"))
    assert first == again
    assert first[0][0] == first[1][0] != first[2][0]
    assert first[3][0] is None and first[4][0] is None
    assert not {r[0] for r in first[:3]} & {r[0] for r in other[:3]}
    assert [r[1] for r in first] == ["x", "x", None, "y", "y"]
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(df, b"")


def test_key_stays_out_of_plans(spark):
    df = pseudonyms.pseudonymise(spark.createDataFrame([("0911",)], "a_subs string"), b"made-up-key-of-this-test")
    assert "made-up-key" not in df._jdf.queryExecution().toString()


def test_released_calls_keep_all_rows(spark, data_root):
    source = os.path.join(data_root, "odd")
    released = jobs.pseudonymised_feeds(spark, source)
    calls = Tables(spark, source).calls
    assert released.columns == ["caller", "called", *calls.columns[2:]]
    assert_same_rows(rows(released.drop("caller", "called")), rows(calls.drop("a_subs", "b_subs")))
    numbers = calls.select(canonical_number(F.col("a_subs"))).distinct().count()
    assert released.select("caller").distinct().count() == numbers


def test_backup_of_all_tables_reports_changes(spark, data_root):
    source = os.path.join(data_root, "odd")
    report = jobs.backup_warehouse(spark, source).collect()
    for name in jobs.SOURCE_TABLES:
        df = spark.read.parquet(table_path(source, name))
        lines = [r for r in report if r.table_name == name]
        assert [r.source_name for r in lines] == df.columns
        nulls = df.select([F.count_if(F.col(c).isNull()) for c in df.columns]).first()
        assert [r.nulls_replaced for r in lines] == list(nulls)
        assert {r.rows_written for r in lines} == {df.count()}
    assert [r.target_name for r in report if r.table_name == "cells"] == jobs.BACKUP_NAMES["cells"]
