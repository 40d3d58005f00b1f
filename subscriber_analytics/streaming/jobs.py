"""Continuous jobs with Structured Streaming.

Every job reads its feed with the fixed source schema, keeps its progress in a
checkpoint folder and writes so that a restart neither loses nor repeats rows:

* stateless ingest writes through the file sink, whose commit log makes each
  micro-batch visible exactly once;
* de-duplicated events go to a table partitioned by event day and batch, which
  is itself the memory of what was written, so no event id is ever forgotten;
* running aggregates write per micro-batch with ``foreachBatch`` into a folder
  partitioned by batch id, overwriting that one partition, so a replayed batch
  replaces its own earlier attempt; a key's current value is its row from the
  latest batch (changed totals) or the sum of its rows (increments), and
  ``merge_batches`` puts old batches together so that reading stays cheap;
* alerts and traces find what earlier batches left in such folders, so a batch
  needs no other state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ..functions.dates import activity_month
from ..functions.geo import pad_code
from ..functions.numeric_text import parse_amount
from ..operators.ingest import ingest_data_charges
from ..operators.network import clean_location_traces, is_always_kept, locate_events
from ..operators.usage import CALL_OUT, SMS_OUT
from ..sources.joins import broadcast_if_small
from ..sources.tables import SCHEMAS
from ..sources.warehouse import materialize, new_work_dir

BATCH = "batch_id"
WINDOW = "15 minutes"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path`` with the table's fixed schema.

    ``path`` is a folder that new files arrive in; a single file is read as a
    one-file glob. The arrival position is kept in ``_file`` (time of arrival, then name) and ``_row``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    arrived = F.unix_micros("_metadata.file_modification_time").cast("string")
    return reader.parquet(path).select(
        "*", F.concat_ws(" ", arrived, "_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


def _batch_writer(path: str):
    """foreachBatch function appending a micro-batch to ``path`` under its batch id, replacing any earlier try."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def _create_batches(spark: SparkSession, path: str, schema: str) -> None:
    """A batch-partitioned folder without rows, so that the first batch can read it; writing nothing to an old one is harmless."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH).parquet(path)


MERGES_SCHEMA = "upto long, location string"


def _merges(path: str) -> str:
    """The log of merges beside a batch-partitioned folder."""
    return f"{path.rstrip('/')}_merges"


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Rows of a batch-partitioned folder: those of the latest merge, and the batches after it."""
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    try:
        last = spark.read.schema(MERGES_SCHEMA).parquet(_merges(path)).orderBy(F.desc("upto")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows  # nothing is merged yet
    merged = spark.read.schema(rows.schema).parquet(last["location"])
    return rows.where(F.col(BATCH) > last["upto"]).unionByName(merged)


def merge_batches(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], upto: int | None = None) -> None:
    """Put all batches up to ``upto`` (default: all but the latest, which may still be replayed) into one set of files.

    ``merge`` reduces their rows to those that readers still need. The merged rows go
    to a folder of their own; a one-row log entry, which appears as a whole,
    then switches readers to it. A run stopped before that changes nothing.
    The files of merged batches are left to the folder's retention.
    """
    last = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    upto = last - 1 if upto is None and last is not None else upto
    if upto is None or upto < 0:
        return
    location = f"{path.rstrip('/')}_merged/{uuid.uuid4().hex}"
    merge(read_batches(spark, path).where(F.col(BATCH) <= upto)).write.parquet(location)
    spark.createDataFrame([(upto, location)], MERGES_SCHEMA).coalesce(1).write.mode("append").parquet(_merges(path))


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's rows from its latest batch."""
    best = rows.groupBy(*keys).agg(F.max(BATCH).alias("_latest"))
    return rows.join(best, keys, "inner").where(F.col(BATCH) == F.col("_latest")).drop("_latest")


def summed_increments(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per key with the sum of its increments, under its latest batch."""
    return rows.groupBy(*keys).agg(F.sum(value).cast("long").alias(value), F.max(BATCH).alias(BATCH))


# --- ingest --------------------------------------------------------------------------------------


def data_charge_ingest(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Unpack arriving data charging records and append them to ``sink`` partitioned by ``activity_date``."""
    rows = ingest_data_charges(stream.drop("_file", "_row"))
    writer = rows.writeStream.format("parquet").partitionBy("activity_date").outputMode("append")
    return _start(writer, checkpoint, available_now).start(sink)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested table; the day key stays text and only committed batches are read."""
    schema = ingest_data_charges(spark.createDataFrame([], SCHEMAS["raw_data_charges"])).schema
    return spark.read.schema(schema).parquet(sink)


# --- signalling ----------------------------------------------------------------------------------


EVENT_DAY = "event_day"
EVENT_STORE_SCHEMA = StructType(
    [*SCHEMAS["signalling"].fields, StructField(EVENT_DAY, DateType()), StructField(BATCH, LongType())]
)


def read_events(spark: SparkSession, store: str) -> DataFrame:
    """The de-duplicated signalling events written so far."""
    return spark.read.schema(EVENT_STORE_SCHEMA).parquet(store).drop(EVENT_DAY, BATCH)


def _create_event_store(spark: SparkSession, store: str) -> None:
    """An event table without rows, so that the first batch can read it; appending nothing to an old one is harmless."""
    spark.createDataFrame([], EVENT_STORE_SCHEMA).write.mode("append").partitionBy(EVENT_DAY, BATCH).parquet(store)


def _store_new_events(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Write the events of a micro-batch that ``store`` lacks and return them, read back.

    Copies of an event share its time, so they can only lie in the same event
    days: those are all that is read of the store. Rows of this batch's own
    earlier attempt are ignored and then replaced, so a replay changes nothing.
    """
    spark = batch.sparkSession
    events = batch.drop("_file", "_row").withColumn(EVENT_DAY, F.to_date("ts")).dropDuplicates(["event_id"])
    # One row per calendar day that the batch touches, however many events it has.
    days = [r[0] for r in batch.select(F.to_date("ts")).distinct().collect()]
    stored = spark.read.schema(EVENT_STORE_SCHEMA).parquet(store).where(F.col(EVENT_DAY).isin(days))
    earlier = stored.where(F.col(BATCH) < batch_id).select(EVENT_DAY, "event_id")
    new = events.join(earlier, [EVENT_DAY, "event_id"], "left_anti").withColumn(BATCH, F.lit(batch_id).cast("long"))
    (
        new.select(*EVENT_STORE_SCHEMA.names)
        .hint("rebalance", F.col(EVENT_DAY))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EVENT_DAY, BATCH)
        .parquet(store)
    )
    written = spark.read.schema(EVENT_STORE_SCHEMA).parquet(store)
    return written.where(F.col(EVENT_DAY).isin(days) & (F.col(BATCH) == batch_id)).drop(EVENT_DAY, BATCH)


def signalling_dedupe(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each signalling event once to ``store``, however late it or its copies arrive."""
    _create_event_store(stream.sparkSession, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        _store_new_events(batch, batch_id, store)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now).start()


def cell_load(
    stream: DataFrame, store: str, increments: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct events per cell in 15-minute event-time windows, updated as events arrive.

    Each micro-batch adds the counts of the events that ``store`` lacked to an
    increments folder under its batch id; a window's load is the sum of its
    increments, so late events land in their own window whenever they come and
    no per-window state is kept.
    """
    _create_event_store(stream.sparkSession, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(increments)(_window_counts(_store_new_events(batch, batch_id, store)), batch_id)

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now).start()


LOAD_KEYS = ["window_start", "lac5", "cell5"]


def _window_counts(events: DataFrame) -> DataFrame:
    return (
        events.select(
            F.window("ts", WINDOW).start.alias("window_start"),
            pad_code(F.col("lac")).alias("lac5"),
            pad_code(F.col("cell")).alias("cell5"),
        )
        .groupBy("window_start", "lac5", "cell5")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def current_cell_load(spark: SparkSession, increments: str, cells: DataFrame) -> DataFrame:
    """Events per (window, cell) so far, with the cell's province (NULL for unknown cells)."""
    totals = summed_increments(read_batches(spark, increments), LOAD_KEYS, "events")
    ref = broadcast_if_small(cells.select(F.col("lac").alias("lac5"), F.col("cell").alias("cell5"), "province"))
    return totals.join(ref, ["lac5", "cell5"], "left").select("window_start", "lac5", "cell5", "province", "events")


# --- usage ---------------------------------------------------------------------------------------


def monthly_usage(stream: DataFrame, updates: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running outgoing calls, SMS and call seconds per subscriber-month."""
    t = F.col("call_type")
    totals = (
        stream.select(
            F.col("a_subs").alias("msisdn"),
            activity_month(F.col("activity_date")).alias("month"),
            "call_type",
            F.when(t == CALL_OUT, parse_amount(F.col("call_duration"))).alias("secs"),
        )
        .groupBy("msisdn", "month")
        .agg(
            F.count(F.when(t == CALL_OUT, 1)).alias("calls_out"),
            F.count(F.when(t == SMS_OUT, 1)).alias("sms_out"),
            F.sum("secs").alias("seconds_out"),
        )
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_batch_writer(updates))
    return _start(writer, checkpoint, available_now).start()


def current_monthly_usage(spark: SparkSession, updates: str) -> DataFrame:
    """Current monthly totals: each subscriber-month's row from the latest batch that changed it."""
    return latest_rows(read_batches(spark, updates), ["msisdn", "month"]).select(
        "msisdn", "month", "calls_out", "sms_out", "seconds_out"
    )


# --- alerts --------------------------------------------------------------------------------------

ALERTS = "msisdn string, day string, rows_seen long, spend_at_alert double"
RUNNING_SPEND = f"msisdn string, day string, seen long, total double, alerted boolean, {BATCH} long"
# A line's charges are added up in runs of so many rows of a file, so that a busy line is spread over tasks.
ROWS_PER_RUN = 100_000


def _running_spend(sink: str) -> str:
    """The folder of running sums beside the alerts."""
    return f"{sink.rstrip('/')}_running"


def spend_alerts(
    stream: DataFrame, sink: str, checkpoint: str, threshold: float = 100000.0, available_now: bool = True
) -> StreamingQuery:
    """One alert per (subscriber, day) when its running voice and SMS core spend first exceeds ``threshold``.

    Rows are summed in arrival order (file, then row within the file). Each run
    of rows tells its sum and the highest running sum within it, which finds the
    run in which a subscriber passes the threshold; only that run is looked at row
    by row. Running sums are kept per batch, with a flag for subscribers who had
    their alert, so no key alerts twice and a replayed batch replaces itself.
    """
    key, run = ["msisdn", "day"], ["msisdn", "day", "_file", "run"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        in_run = Window.partitionBy(*run).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
        rows = batch.select(
            F.col("a_subs").alias("msisdn"),
            F.col("activity_date").alias("day"),
            F.coalesce(parse_amount(F.col("core_balance")), F.lit(0.0)).alias("amount"),
            "_file",
            "_row",
            F.floor(F.col("_row") / ROWS_PER_RUN).alias("run"),
        ).withColumns({"nth": F.count(F.lit(1)).over(in_run), "upto": F.sum("amount").over(in_run)})
        earlier = read_batches(spark, _running_spend(sink), RUNNING_SPEND).where(F.col(BATCH) < batch_id)
        before = latest_rows(earlier, key).select(*key, F.col("seen").alias("seen_0"), F.col("total").alias("total_0"), "alerted")
        runs_before = Window.partitionBy(*key).orderBy("_file", "run").rowsBetween(Window.unboundedPreceding, -1)

        def so_far(column: str, start: str) -> Column:
            return F.coalesce(F.sum(column).over(runs_before), F.lit(0)) + F.coalesce(start, F.lit(0))

        runs = materialize(
            rows.groupBy(*run)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("sum"), F.max("upto").alias("highest"))
            .join(before, key, "left")
            .withColumns({"seen": so_far("rows", "seen_0"), "total": so_far("sum", "total_0")})
        )
        passing = runs.where(~F.coalesce("alerted", F.lit(False)) & (F.col("total") + F.col("highest") > threshold))
        first = passing.groupBy(*key).agg(F.min(F.struct("_file", "run", "seen", "total")).alias("first")).select(*key, "first.*")
        row = F.struct("_row", (F.col("seen") + F.col("nth")).alias("rows_seen"), (F.col("total") + F.col("upto")).alias("spend_at_alert"))
        alerts = materialize(
            rows.join(first, run)
            .where(F.col("total") + F.col("upto") > threshold)
            .groupBy(*key)
            .agg(F.min(row).alias("row"))
            .select(*key, "row.rows_seen", "row.spend_at_alert")
        )
        _batch_writer(sink)(alerts, batch_id)
        sums = runs.groupBy(*key).agg(
            F.max(F.col("seen") + F.col("rows")).alias("seen"),
            F.max_by(F.col("total") + F.col("sum"), F.struct("_file", "run")).alias("total"),
            F.max(F.coalesce("alerted", F.lit(False))).alias("had"),
        )
        sums = sums.join(alerts.select(*key, F.lit(True).alias("now")), key, "left")
        alerted = F.col("had") | F.coalesce("now", F.lit(False))
        _batch_writer(_running_spend(sink))(sums.select(*key, "seen", "total", alerted.alias("alerted")), batch_id)

    for path, schema in ((_running_spend(sink), RUNNING_SPEND), (sink, f"{ALERTS}, {BATCH} long")):
        _create_batches(stream.sparkSession, path, schema)
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now).start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts written so far."""
    return read_batches(spark, sink, f"{ALERTS}, {BATCH} long").drop(BATCH)


# --- traces --------------------------------------------------------------------------------------


# SIMs are stored in so many groups per day; a batch reads only the groups and days that it needs.
SIM_GROUPS = 32
PIECE = "piece"


def _day_rows(found: DataFrame, versions: DataFrame) -> DataFrame:
    """What a batch notes of SIMs' days: those with new events, and those that it walked."""
    again = versions.select("imsi", "day", F.lit(None).cast("string").alias(PIECE), F.lit(False).alias("restarts"), F.lit(True).alias("walked"))
    return found.withColumn("walked", F.lit(False)).unionByName(again)


def trace_cleaning(
    stream: DataFrame,
    cells: DataFrame,
    store: str,
    results: str,
    days: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean each subscriber's trace as events arrive; late events revise later decisions.

    ``store`` holds the located events by day and group of SIMs, and ``days``
    which days each SIM has and whether one of its events there is unchecked. Such an
    event is always kept, so what comes after it does not depend on what was
    before. A batch therefore walks a SIM's trace again only from the last such
    day before its first new event, and reads nothing older. Kept events are
    written to ``results`` as the batch's version of the days that it walked.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.date_format("ts", "yyyyMMdd")
        group = F.pmod(F.xxhash64("imsi"), F.lit(SIM_GROUPS)).cast("string")
        located = locate_events(batch.drop("_file", "_row"), cells).withColumns(
            {"day": day, PIECE: F.concat_ws("-", day, group), BATCH: F.lit(batch_id).cast("long")}
        )
        (
            located.hint("rebalance", F.col(PIECE))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PIECE, BATCH)
            .parquet(store)
        )
        fresh = located.groupBy("imsi", "day", PIECE).agg(F.max(is_always_kept()).alias("restarts"))
        history = spark.read.schema(f"{TRACE_EVENTS}, {PIECE} string, {BATCH} long").parquet(store)
        if batch_id == 0:
            # Nothing is older, so every trace is walked as a whole and no day of it has to be looked up.
            walked = clean_location_traces(history.where(F.col(BATCH) == 0))
            _batch_writer(results)(walked.withColumn("day", day), batch_id)
            fresh = materialize(fresh)
            _batch_writer(days)(_day_rows(fresh, fresh), batch_id)
            return
        earlier = read_batches(spark, days, TRACE_DAYS).where((F.col(BATCH) < batch_id) & ~F.col("walked"))
        # The last day before the first new event from which the walk can start afresh; null: from the beginning.
        known = materialize(
            earlier.select(*fresh.columns, F.lit(False).alias("new"))
            .unionByName(fresh.withColumn("new", F.lit(True)))
            .groupBy("imsi", "day", PIECE)
            .agg(F.max("restarts").alias("restarts"), F.max("new").alias("new"), F.max(F.col("restarts") & F.col("new")).alias("restarts_now"))
        )
        first = known.where("new").groupBy("imsi").agg(F.min("day").alias("first_new"))
        starts = (
            known.join(first, "imsi")
            .groupBy("imsi")
            .agg(F.max(F.when(F.col("restarts") & (F.col("day") < F.col("first_new")), F.col("day"))).alias("start"))
        )
        needed = materialize(
            known.join(starts, "imsi").where(F.col("start").isNull() | (F.col("day") >= F.col("start"))).select("imsi", "day", PIECE, "start")
        )
        # At most one name per group and day that the batch needs.
        pieces = [r[0] for r in needed.select(PIECE).distinct().collect()]
        history = history.where(F.col(PIECE).isin(pieces) & (F.col(BATCH) <= batch_id))
        walked = clean_location_traces(history.join(needed.select("imsi", "day"), ["imsi", "day"], "left_semi"))
        after_start = F.col("start").isNull() | (F.col("day") > F.col("start"))
        versions = needed.where(after_start).select("imsi", "day")
        _batch_writer(results)(walked.withColumn("day", day).join(versions, ["imsi", "day"], "left_semi"), batch_id)
        found = known.where("new").select("imsi", "day", PIECE, F.col("restarts_now").alias("restarts"))
        _batch_writer(days)(_day_rows(found, versions), batch_id)

    _create_batches(stream.sparkSession, days, TRACE_DAYS)
    writer = stream.writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now).start()


TRACE_DAYS = f"imsi string, day string, {PIECE} string, restarts boolean, walked boolean, {BATCH} long"
TRACE_EVENTS = (
    "event_id long, imsi string, ts timestamp, message string, tmsi string, lac string, cell string, "
    "province string, lat double, lon double, day string"
)


def current_traces(spark: SparkSession, results: str, days: str) -> DataFrame:
    """Kept events of every subscriber and day from the latest batch that walked that day."""
    latest = read_batches(spark, days, TRACE_DAYS).where("walked").groupBy("imsi", "day").agg(F.max(BATCH).alias(BATCH))
    return read_batches(spark, results).join(latest, ["imsi", "day", BATCH], "inner").select(
        "event_id", "imsi", "ts", "message", "tmsi", "province", "lat", "lon"
    )


# --- runs over a folder of source tables ---------------------------------------------------------


def _table(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def streaming_data_charge_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``raw_data_charges`` into a day-partitioned table and read the table back."""
    work = new_work_dir(spark, "data_charge_stream")
    q = data_charge_ingest(read_stream(spark, _table(source_dir, "raw_data_charges"), "raw_data_charges"),
                           f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return read_ingested(spark, f"{work}/table").select(*STREAMED_CHARGE_COLUMNS)


STREAMED_CHARGE_COLUMNS = [
    "a_subs", "begin_date", "activity_type", "balances_info", "session_id", "core_balance", "voice_and_sms_on_net",
    "on_net_credit", "sms_on_net_currency", "data_currency", "voice_on_net_seconds", "activity_date",
]


def streaming_signalling_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``signalling`` once through de-duplication and read the event table back."""
    work = new_work_dir(spark, "signalling_dedupe_stream")
    q = signalling_dedupe(read_stream(spark, _table(source_dir, "signalling"), "signalling"), f"{work}/events",
                          f"{work}/checkpoint")
    q.awaitTermination()
    return read_events(spark, f"{work}/events")


def streaming_cell_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``signalling`` into windowed cell load and read the current loads with provinces."""
    work = new_work_dir(spark, "cell_load_stream")
    q = cell_load(read_stream(spark, _table(source_dir, "signalling"), "signalling"), f"{work}/events",
                  f"{work}/increments", f"{work}/checkpoint")
    q.awaitTermination()
    cells = spark.read.schema(SCHEMAS["cells"]).parquet(_table(source_dir, "cells"))
    return current_cell_load(spark, f"{work}/increments", cells)


def streaming_monthly_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``calls`` into running monthly totals and read the current totals."""
    work = new_work_dir(spark, "monthly_usage_stream")
    q = monthly_usage(read_stream(spark, _table(source_dir, "calls"), "calls"), f"{work}/updates",
                      f"{work}/checkpoint")
    q.awaitTermination()
    return current_monthly_usage(spark, f"{work}/updates")


def streaming_spend_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``voice_charges`` through the daily spend alert (threshold 100000) and read the alerts."""
    work = new_work_dir(spark, "spend_alert_stream")
    q = spend_alerts(read_stream(spark, _table(source_dir, "voice_charges"), "voice_charges"), f"{work}/alerts",
                     f"{work}/checkpoint")
    q.awaitTermination()
    return read_alerts(spark, f"{work}/alerts")


def streaming_trace_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``signalling`` through continuous trace cleaning and read the current kept events."""
    work = new_work_dir(spark, "trace_stream")
    cells = spark.read.schema(SCHEMAS["cells"]).parquet(_table(source_dir, "cells"))
    q = trace_cleaning(read_stream(spark, _table(source_dir, "signalling"), "signalling"), cells,
                       f"{work}/store", f"{work}/results", f"{work}/days", f"{work}/checkpoint")
    q.awaitTermination()
    return current_traces(spark, f"{work}/results", f"{work}/days")
