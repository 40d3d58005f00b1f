"""Streaming jobs fed in two runs on one checkpoint give the batch answer: nothing lost, nothing doubled."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.functions.numeric_text import parse_amount
from subscriber_analytics.operators.network import clean_location_traces
from subscriber_analytics.plans import jobs
from subscriber_analytics.sources.tables import SCHEMAS, Tables
from subscriber_analytics.streaming import jobs as streaming

from .compare import assert_same_rows

PARTS = 4


def _split(source_dir, table, target):
    """Write the table as PARTS files in table order (names sort in arrival order)."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    step = -(-data.num_rows // PARTS)
    os.makedirs(target, exist_ok=True)
    for i in range(PARTS):
        pq.write_table(data.slice(i * step, step), os.path.join(target, f"part-{i:03d}.parquet"))


@pytest.fixture()
def feed(data_root):
    """Folders holding the first half and the whole of a table, split into files."""
    source = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="run-")

    def make(table):
        full = os.path.join(work, f"{table}-all")
        _split(source, table, full)
        first = os.path.join(work, f"{table}-live")
        os.makedirs(first)
        files = sorted(os.listdir(full))
        for name in files[: PARTS // 2]:
            os.link(os.path.join(full, name), os.path.join(first, name))

        def arrive_rest():
            for name in files[PARTS // 2:]:
                os.link(os.path.join(full, name), os.path.join(first, name))

        return first, arrive_rest, work

    return source, make


def _twice(start, live, arrive_rest):
    start(live).awaitTermination()
    arrive_rest()
    start(live).awaitTermination()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_data_charge_ingest_restarts(spark, feed):
    source, make = feed
    live, rest, work = make("raw_data_charges")
    sink, ckpt = f"{work}/sink", f"{work}/ckpt"
    _twice(lambda p: streaming.data_charge_ingest(streaming.read_stream(spark, p, "raw_data_charges", 1), sink, ckpt),
           live, rest)
    got = streaming.read_ingested(spark, sink).select(*streaming.STREAMED_CHARGE_COLUMNS)
    want = jobs.ingest_data_charges(spark, source).select(*streaming.STREAMED_CHARGE_COLUMNS)
    assert_same_rows(rows(got), rows(want))


def test_signalling_dedupe_restarts(spark, feed):
    source, make = feed
    live, rest, work = make("signalling")
    sink, ckpt = f"{work}/sink", f"{work}/ckpt"
    _twice(lambda p: streaming.signalling_dedupe(streaming.read_stream(spark, p, "signalling", 1), sink, ckpt),
           live, rest)
    got = streaming.read_events(spark, sink)
    want = Tables(spark, source).signalling.dropDuplicates(["event_id"])
    assert_same_rows(rows(got), rows(want))


def test_cell_load_restarts(spark, feed):
    source, make = feed
    live, rest, work = make("signalling")
    updates, ckpt = f"{work}/updates", f"{work}/ckpt"
    _twice(lambda p: streaming.cell_load(streaming.read_stream(spark, p, "signalling", 1), f"{work}/events", updates,
                                         ckpt), live, rest)
    t = Tables(spark, source)
    streaming.merge_batches(spark, updates, lambda df: streaming.summed_increments(df, streaming.LOAD_KEYS, "events"))
    got = streaming.current_cell_load(spark, updates, t.cells)
    located = jobs.locate_events(spark, source)
    want = (
        t.signalling.select(
            F.window("ts", "15 minutes").start.alias("window_start"),
            F.when(F.length("lac") >= 5, F.col("lac")).otherwise(F.lpad("lac", 5, "0")).alias("lac5"),
            F.when(F.length("cell") >= 5, F.col("cell")).otherwise(F.lpad("cell", 5, "0")).alias("cell5"),
            "event_id",
        )
        .groupBy("window_start", "lac5", "cell5")
        .agg(F.countDistinct("event_id").alias("events"))
        .join(t.cells.select(F.col("lac").alias("lac5"), F.col("cell").alias("cell5"), "province"),
              ["lac5", "cell5"], "left")
        .select("window_start", "lac5", "cell5", "province", "events")
    )
    assert located.count() > 0
    assert_same_rows(rows(got), rows(want))


def test_monthly_usage_restarts(spark, feed):
    source, make = feed
    live, rest, work = make("calls")
    updates, ckpt = f"{work}/updates", f"{work}/ckpt"
    def start(p):
        return streaming.monthly_usage(streaming.read_stream(spark, p, "calls", 1), updates, ckpt)

    start(live).awaitTermination()
    # Batches are merged between the runs and after them.
    streaming.merge_batches(spark, updates, lambda df: streaming.latest_rows(df, ["msisdn", "month"]))
    rest()
    start(live).awaitTermination()
    before = rows(streaming.current_monthly_usage(spark, updates))
    streaming.merge_batches(spark, updates, lambda df: streaming.latest_rows(df, ["msisdn", "month"]))
    assert_same_rows(rows(streaming.current_monthly_usage(spark, updates)), before)
    got = streaming.current_monthly_usage(spark, updates)
    calls = Tables(spark, source).calls
    t = F.col("call_type")
    want = calls.groupBy(F.col("a_subs").alias("msisdn"), F.substring("activity_date", 1, 6).alias("month")).agg(
        F.count(F.when(t == "MOC", 1)).alias("calls_out"),
        F.count(F.when(t == "SMO", 1)).alias("sms_out"),
        F.sum(F.when(t == "MOC", parse_amount(F.col("call_duration")))).alias("seconds_out"),
    )
    assert_same_rows(rows(got), rows(want))


def test_spend_alerts_restart_once_each(spark, feed):
    source, make = feed
    live, rest, work = make("voice_charges")
    sink, ckpt = f"{work}/sink", f"{work}/ckpt"
    threshold = 20000.0
    _twice(lambda p: streaming.spend_alerts(streaming.read_stream(spark, p, "voice_charges", 1), sink, ckpt,
                                            threshold=threshold), live, rest)
    got = rows(streaming.read_alerts(spark, sink))
    table = pq.read_table(os.path.join(source, "voice_charges.parquet")).to_pandas()
    amounts = Tables(spark, source).voice_charges.select(parse_amount(F.col("core_balance")).alias("a")).toPandas().a
    table["amount"] = amounts.values
    want, state = [], {}
    for r in table.itertuples():
        seen, total, done = state.get((r.a_subs, r.activity_date), (0, 0.0, False))
        seen += 1
        if pd.notna(r.amount):
            total += r.amount
        if not done and total > threshold:
            done = True
            want.append((r.a_subs, r.activity_date, seen, total))
        state[(r.a_subs, r.activity_date)] = (seen, total, done)
    assert len(want) > 0
    assert_same_rows(got, want)


def test_trace_cleaning_revises_late_events(spark, feed):
    source, make = feed
    live, rest, work = make("signalling")
    ckpt = f"{work}/ckpt"
    cells = Tables(spark, source).cells
    _twice(lambda p: streaming.trace_cleaning(streaming.read_stream(spark, p, "signalling", 1), cells,
                                              f"{work}/store", f"{work}/results", f"{work}/days", ckpt),
           live, rest)
    got = streaming.current_traces(spark, f"{work}/results", f"{work}/days")
    want = jobs.clean_location_traces(spark, source)
    assert_same_rows(rows(got), rows(want))
    # The last batch holds late events of a few days, and walks less than the whole history.
    versions = spark.read.parquet(f"{work}/days").where("walked")
    last = versions.agg(F.max("batch_id")).first()[0]
    assert versions.where(F.col("batch_id") == last).count() < versions.select("imsi", "day").distinct().count()


def test_first_traces_are_walked_without_looking_up_their_days(spark, data_root, monkeypatch):
    source, work = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-")
    plans = []

    def clean(located):
        plans.append(located._jdf.queryExecution().optimizedPlan().toString())
        return clean_location_traces(located)

    monkeypatch.setattr(streaming, "clean_location_traces", clean)
    stream = streaming.read_stream(spark, f"{source}/signalling.parquet", "signalling")
    streaming.trace_cleaning(
        stream, Tables(spark, source).cells, f"{work}/store", f"{work}/results", f"{work}/days", f"{work}/ckpt"
    ).awaitTermination()
    assert len(plans) == 1 and "Join" not in plans[0]
    assert_same_rows(rows(streaming.current_traces(spark, f"{work}/results", f"{work}/days")), rows(jobs.clean_location_traces(spark, source)))


def test_late_events_are_kept_and_late_copies_dropped(spark):
    """Made-up events: a copy that comes batches later, an event a month behind the others, and a replayed batch."""
    store = f"{tempfile.mkdtemp(prefix='run-')}/events"
    streaming._create_event_store(spark, store)

    def batch(batch_id, *events):
        rows = [(i, "sim", dt.datetime.fromisoformat(ts), "m", None, "1", "2") for i, ts in events]
        new = streaming._store_new_events(spark.createDataFrame(rows, SCHEMAS["signalling"]), batch_id, store)
        return sorted(r.event_id for r in new.collect())

    assert batch(0, (1, "2017-12-30 10:00"), (1, "2017-12-30 10:00"), (2, "2017-12-31 10:00")) == [1, 2]
    assert batch(1, (3, "2017-12-31 11:00")) == [3]
    assert batch(2, (1, "2017-12-30 10:00"), (4, "2017-12-01 10:00")) == [4]
    assert batch(2, (1, "2017-12-30 10:00"), (4, "2017-12-01 10:00")) == [4]
    assert sorted(r.event_id for r in streaming.read_events(spark, store).collect()) == [1, 2, 3, 4]


def test_alerts_follow_arrival_not_file_names(spark):
    """Made-up charges: the file that sorts last by name arrives first."""
    work = tempfile.mkdtemp(prefix="run-")
    for name, amount, arrived in (("b", "70", 1_500_000_000), ("a", "50", 1_500_000_100)):
        path = f"{work}/live/{name}.parquet"
        os.makedirs(f"{work}/live", exist_ok=True)
        frame = pd.DataFrame({c: [None] for c in SCHEMAS["voice_charges"].names}, dtype="object")
        frame[["a_subs", "activity_date", "core_balance"]] = ["849", "20171201", amount]
        pq.write_table(pa.Table.from_pandas(frame, pa.schema([(c, pa.string()) for c in frame.columns])), path)
        os.utime(path, (arrived, arrived))
    stream = streaming.read_stream(spark, f"{work}/live", "voice_charges")
    streaming.spend_alerts(stream, f"{work}/alerts", f"{work}/ckpt", threshold=60.0).awaitTermination()
    assert rows(streaming.read_alerts(spark, f"{work}/alerts")) == [("849", "20171201", 1, 70.0)]
