"""Signalling events placed on the map: location, hops between events and trace cleaning."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km, pad_code, round_half_up
from ..sources.joins import broadcast_if_small
from ..sources.warehouse import materialize

# Message kinds whose position is checked for implausible jumps.
CHECKED_MESSAGE = r"\A(BSSAP|RANAP)_(SRV_REQ|LU_REQ|IMSI_ATTACH|IMSI_DETACH)\z"
JUMP_KM = 20.0
FAST_KM = 10.0
FAST_KMH = 50.0

KEEP, DROP, JUMP, OPEN = "keep", "drop", "jump", "open"

TRACE_COLUMNS = ["event_id", "imsi", "ts", "message", "tmsi", "province", "lat", "lon"]


def locate_events(signalling: DataFrame, cells: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Every event with province, lat and lon of its cell; unknown cells give NULLs.

    Event codes are padded to five characters (longer codes kept whole). The
    cell table is broadcast when its row count is under ``max_broadcast_rows``,
    which keeps the busiest cell from landing in one shuffle partition;
    otherwise it is a shuffle join, where adaptive execution splits skewed keys.
    """
    ev = signalling.withColumn("_lac5", pad_code(F.col("lac"))).withColumn("_cell5", pad_code(F.col("cell")))
    ref = cells.select(
        F.col("lac").alias("_lac5"), F.col("cell").alias("_cell5"), "province", "lat", "lon"
    )
    ref = broadcast_if_small(ref, max_broadcast_rows)
    return ev.join(ref, ["_lac5", "_cell5"], "left").select(
        "event_id", "imsi", "ts", "message", "tmsi", "lac", "cell", "province", "lat", "lon"
    )


def _with_previous(located: DataFrame, *columns: str, bucket: str = "hour") -> DataFrame:
    """Each located event once, with the event before it in its subscriber's trace as ``prev`` (null for the first).

    The trace is cut into time buckets (``bucket`` is a ``date_trunc`` unit), so
    a subscriber with a very long trace is spread over many tasks: inside a
    bucket a window over (imsi, bucket) finds the event before; for the first
    event of a bucket it is the last event of the subscriber's previous non-empty
    bucket, found on a small table of bucket boundaries. Copies of one event sort
    next to each other and are dropped in the same windowed pass.
    """
    fields = ["ts", "event_id", "lat", "lon", *columns]
    ev = located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "imsi", *fields, F.date_trunc(bucket, F.col("ts")).alias("_bucket")
    )
    w = Window.partitionBy("imsi", "_bucket").orderBy("ts", "event_id")
    ev = ev.withColumn("_prev_id", F.lag("event_id").over(w)).where(
        F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("event_id"))
    )
    point = F.struct(*fields)
    inside = ev.select("imsi", *fields, F.lag(point).over(w).alias("prev")).where(F.col("prev").isNotNull())
    bounds = ev.groupBy("imsi", "_bucket").agg(F.min(point).alias("first"), F.max(point).alias("last"))
    wb = Window.partitionBy("imsi").orderBy("_bucket")
    across = bounds.select("imsi", "first.*", F.lag("last").over(wb).alias("prev"))
    return inside.unionByName(across)


def movement_hops(located: DataFrame, bucket: str = "hour") -> DataFrame:
    """Distance and speed from each event to the one before it in its subscriber's trace."""
    hops = _with_previous(located, bucket=bucket).where(F.col("prev").isNotNull())
    elapsed = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev.ts"))) / 1e6
    dist = haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon"))
    speed = F.when(F.col("elapsed_s") != 0, F.col("_dist") / (F.col("elapsed_s") / 3600.0))
    return (
        hops.select(
            "event_id",
            "imsi",
            F.col("prev.event_id").alias("prev_event_id"),
            elapsed.alias("elapsed_s"),
            dist.alias("_dist"),
        )
        .select(
            "event_id",
            "imsi",
            "prev_event_id",
            "elapsed_s",
            round_half_up(F.col("_dist")).alias("distance_km"),
            round_half_up(speed).alias("speed_kmh"),
        )
    )


def _is_checked() -> Column:
    return F.coalesce(F.col("message").rlike(CHECKED_MESSAGE) & (F.trim(F.col("tmsi")) != "null"), F.lit(False))


def is_always_kept() -> Column:
    """Whether trace cleaning keeps a located event whatever comes before it, and so can start afresh there."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~_is_checked()


def _jumps(start: Column, end: Column) -> Column:
    """Whether going from one point (us, lat, lon) to another is implausible; no elapsed time means infinite speed."""
    km = haversine_km(start["lat"], start["lon"], end["lat"], end["lon"])
    hours = (end["us"] - start["us"]) / F.lit(3.6e9)
    return (km > JUMP_KM) | ((km > FAST_KM) & ((hours == 0) | (km > FAST_KMH * hours)))


def _keep_plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk undecided events from the kept event before them.

    An event is kept if none was kept before, or if it jumps neither from the
    last kept one nor from the one before it.
    """

    def jumps(start: tuple, end: tuple) -> bool:
        (us1, lat1, lon1), (us2, lat2, lon2) = start, end
        half = [math.sin(math.radians(x) / 2) ** 2 for x in (lat2 - lat1, lon2 - lon1)]
        a = half[0] + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * half[1]
        km = EARTH_RADIUS_KM * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))
        hours = (us2 - us1) / 3.6e9
        return km > JUMP_KM or km > FAST_KM and (hours == 0 or km > FAST_KMH * hours)

    walked = last = None
    for batch in batches:
        kept = []
        columns = (batch.column(c).to_pylist() for c in ("imsi", "anchor", "jumped", "us", "lat", "lon"))
        for imsi, anchor, jumped, us, lat, lon in zip(*columns):
            if (imsi, anchor) != walked:
                walked, last = (imsi, anchor), anchor and (anchor["us"], anchor["lat"], anchor["lon"])
            here = (us, lat, lon)
            kept.append(last is None or not (jumped or jumps(last, here)))
            last = here if kept[-1] else last
        yield batch.filter(pa.array(kept, pa.bool_()))


def judged_events(located: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Every located event with ``verdict`` keep, drop or open, and the latest surely kept event before it (``anchor``).

    The event before decides most cases. An unchecked event is kept; a checked
    one is dropped if it is the first, has another tmsi than the event before or
    jumps from it. A checked event that follows a kept one is kept too, as the
    last kept event is then the one before. Only the checked events that follow
    a dropped one stay open: they depend on which of them are kept. So do those
    that jump (``jumped``) while no event is surely kept yet, as the first event
    kept may come from anywhere.

    The trace is cut into buckets of ``bucket_hours``, so that a subscriber with
    a very long trace is spread over many tasks. What a bucket
    needs to know of earlier ones comes from a table with one row per bucket.
    """
    trace = located.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *TRACE_COLUMNS,
        F.unix_micros("ts").alias("us"),
        F.floor(F.unix_micros("ts") / F.lit(3_600_000_000 * bucket_hours)).alias("bucket"),
        _is_checked().alias("checked"),
    )
    order = Window.partitionBy("imsi", "bucket").orderBy("us", "event_id")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    point = F.struct("us", "event_id", "lat", "lon", "tmsi", "checked")

    def kind(before: Column, here: Column) -> Column:
        other = ~F.coalesce(before["tmsi"] == here["tmsi"], F.lit(False))
        return F.when(~here["checked"], KEEP).when(other, DROP).when(_jumps(before, here), JUMP).otherwise(OPEN)

    def known(value: Column, when: Column) -> Column:
        return F.last(F.when(when, value), ignorenulls=True)

    # Copies of an event sort side by side.
    events = trace.withColumns({"here": point, "before": F.lag(point).over(order)}).where(
        F.col("before").isNull() | (F.col("before.event_id") != F.col("event_id"))
    )
    # In a bucket, the kind of the first event is not known yet unless it is unchecked.
    first_known = F.when(F.col("before").isNotNull() | ~F.col("checked"), kind(F.col("before"), F.col("here")))
    events = events.withColumn("kind", first_known).withColumn("closed", known(F.col("kind"), F.col("kind") != OPEN).over(until))
    events = events.withColumn("anchor", known(F.col("here"), F.col("closed") == KEEP).over(until))
    leads = F.col("closed").isNull()
    buckets = events.groupBy("imsi", "bucket").agg(
        F.min("here").alias("first"),
        F.max("here").alias("last"),
        F.max(F.when(leads, F.col("here"))).alias("lead"),
        F.max("anchor").alias("anchor"),
        F.max_by("closed", F.when(~leads, F.struct("us", "event_id"))).alias("closed"),
    )
    in_turn = Window.partitionBy("imsi").orderBy("bucket")
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        buckets.withColumn("first_kind", kind(F.lag("last").over(in_turn), F.col("first")))
        .withColumn("closes", F.coalesce("closed", F.when(F.col("first_kind") != OPEN, F.col("first_kind"))))
        .withColumn("led_by", F.when(F.col("first_kind") != OPEN, F.col("first_kind")).otherwise(F.last("closes", True).over(earlier)))
        .withColumn("lead", F.when(F.col("led_by") == KEEP, F.col("lead")))
        .withColumn("earlier", F.last(F.coalesce("anchor", "lead"), True).over(earlier))
        .select("imsi", "bucket", "first_kind", "led_by", "lead", "earlier")
    )
    judged = events.join(buckets, ["imsi", "bucket"]).select(
        *TRACE_COLUMNS,
        "us",
        F.coalesce("kind", "first_kind").alias("kind"),
        F.coalesce("closed", "led_by").alias("after"),
        F.coalesce("anchor", F.when(~leads, F.col("lead")), "earlier").alias("anchor"),
    )
    jumped = F.col("kind") == JUMP
    verdict = (
        F.when((F.col("kind") == OPEN) & (F.col("after") == KEEP), KEEP)
        .when(jumped, F.when(F.col("anchor").isNull(), OPEN).otherwise(DROP))
        .otherwise(F.col("kind"))
    )
    return judged.select(*TRACE_COLUMNS, "us", verdict.alias("verdict"), "anchor", jumped.alias("jumped"))


def clean_location_traces(located: DataFrame) -> DataFrame:
    """Each subscriber's trace with implausible location jumps removed.

    Python sees only the events that ``judged_events`` leaves open. They are
    dealt out by the kept event before them, from which each walk starts.
    """
    events = materialize(judged_events(located).where(F.col("verdict") != DROP))
    undecided = events.where(F.col("verdict") == OPEN)
    settled = (
        undecided.repartition("imsi", "anchor")
        .sortWithinPartitions("imsi", "anchor", "us", "event_id")
        .mapInArrow(_keep_plausible, undecided.schema)
    )
    return events.where(F.col("verdict") == KEEP).unionByName(settled).select(*TRACE_COLUMNS)


def subscriber_mobility_daily(kept: DataFrame) -> DataFrame:
    """Per subscriber and day of a cleaned trace: events, km travelled, top speed and provinces seen.

    A hop leads from one kept event to the next and belongs to the day of the later one.
    """
    before = F.col("prev")
    km = haversine_km(before["lat"], before["lon"], F.col("lat"), F.col("lon"))
    hours = (F.unix_micros("ts") - F.unix_micros(before["ts"])) / F.lit(3.6e9)
    return (
        _with_previous(kept, "province")
        .select("imsi", F.to_date("ts").alias("day"), "province", km.alias("km"), hours.alias("hours"))
        .groupBy("imsi", "day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"),
            F.max(F.when(F.col("hours") > 0, F.col("km") / F.col("hours"))).alias("max_speed_kmh"),
            F.countDistinct("province").alias("provinces"),
        )
    )


def cell_traffic_daily(signalling: DataFrame, cells: DataFrame) -> DataFrame:
    """Events and distinct subscribers per cell and day.

    Events are de-duplicated and counted per (day, cell) before the cell table
    is joined, so the join sees one row per cell-day instead of one per event.
    """
    ev = (
        signalling.dropDuplicates(["event_id"])
        .select(
            F.to_date("ts").alias("day"),
            pad_code(F.col("lac")).alias("lac5"),
            pad_code(F.col("cell")).alias("cell5"),
            "imsi",
        )
        .groupBy("day", "lac5", "cell5")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("imsi").alias("subscribers"))
    )
    ref = broadcast_if_small(cells.select(F.col("lac").alias("lac5"), F.col("cell").alias("cell5"), "province"))
    return ev.join(ref, ["lac5", "cell5"], "left").select(
        "day", "lac5", "cell5", "province", "events", "subscribers"
    )


def home_province(located: DataFrame, devices: DataFrame) -> DataFrame:
    """Each SIM's most frequent province and the phone number of its latest handset row.

    Ties between provinces go to the smallest province; among device rows the
    greatest ``update_time`` text wins (NULL lowest), then the smallest msisdn.
    """
    ev = located.where(F.col("province").isNotNull()).dropDuplicates(["event_id"])
    per_province = ev.groupBy("imsi", "province").agg(F.count(F.lit(1)).alias("n"))
    best = per_province.groupBy("imsi").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("province").alias("p"))).alias("best"),
        F.sum("n").alias("events"),
    )
    homes = best.select(
        "imsi",
        F.col("best.p").alias("home"),
        "events",
        ((-F.col("best.neg_n")) / F.col("events")).alias("share"),
    )
    dev = devices.where(F.col("imsi").isNotNull()).select("imsi", "update_time", "msisdn")
    latest_time = dev.groupBy("imsi").agg(F.max("update_time").alias("_t"))
    owner = (
        dev.join(latest_time, "imsi", "inner")
        .where(F.col("update_time").eqNullSafe(F.col("_t")))
        .groupBy("imsi")
        .agg(F.min("msisdn").alias("msisdn"))
    )
    return homes.join(owner, "imsi", "left").select("imsi", "msisdn", "home", F.col("events").cast("long"), "share")


def cell_busy_windows(signalling: DataFrame, cells: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Per cell and day: the busiest ``window`` of distinct events (earliest on ties) and the day's events.

    Events are de-duplicated and counted per (cell, window) with partial
    aggregates; a cell-day has at most 96 quarter-hour windows, so the ranking
    window per cell-day is small however busy the cell is.
    """
    ev = signalling.dropDuplicates(["event_id"]).select(
        F.to_date("ts").alias("day"),
        F.window("ts", window).start.alias("window_start"),
        pad_code(F.col("lac")).alias("lac5"),
        pad_code(F.col("cell")).alias("cell5"),
    )
    counts = ev.groupBy("day", "lac5", "cell5", "window_start").agg(F.count(F.lit(1)).alias("events"))
    per_day = Window.partitionBy("day", "lac5", "cell5")
    ranked = counts.select(
        "*",
        F.sum("events").over(per_day).alias("day_events"),
        F.row_number().over(per_day.orderBy(F.col("events").desc(), F.col("window_start").asc())).alias("_r"),
    ).where(F.col("_r") == 1)
    ref = broadcast_if_small(cells.select(F.col("lac").alias("lac5"), F.col("cell").alias("cell5"), "province"))
    return ranked.join(ref, ["lac5", "cell5"], "left").select(
        "day", "lac5", "cell5", "province", F.col("window_start").alias("busiest_window_start"),
        F.col("events").alias("busiest_events"), "day_events",
    )
