"""What location traces tell about journeys between provinces and about cells missing from the cell table.

Traces are cut into (SIM, day) pieces, so that a SIM with a very long trace is
spread over many tasks; what crosses midnight goes through a small table with
one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import pad_code


def province_travel_flows(kept: DataFrame) -> DataFrame:
    """Journeys and distinct travellers per day and pair of provinces, from cleaned traces.

    A journey is a pair of consecutive kept events in different provinces; it
    belongs to the day of the later event.
    """
    ev = kept.select("imsi", F.to_date("ts").alias("_day"), F.struct("ts", "event_id", "province").alias("here"))
    within_day = Window.partitionBy("imsi", "_day").orderBy("here.ts", "here.event_id")
    inside = ev.withColumn("before", F.lag("here").over(within_day))
    ends = ev.groupBy("imsi", "_day").agg(F.min("here").alias("here"), F.max("here").alias("last"))
    across = ends.withColumn("before", F.lag("last").over(Window.partitionBy("imsi").orderBy("_day"))).drop("last")
    return (
        inside.unionByName(across)
        .where(F.col("before.province") != F.col("here.province"))
        .groupBy(
            F.date_format("_day", "yyyyMMdd").alias("day"),
            F.col("before.province").alias("from_province"),
            F.col("here.province").alias("to_province"),
            "imsi",
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("day", "from_province", "to_province")
        .agg(F.sum("n").alias("journeys"), F.count(F.lit(1)).alias("travellers"))
    )


def locate_missing_cells(located: DataFrame) -> DataFrame:
    """Province and position of cells without an entry in the cell table, from where their users were around them.

    ``located`` holds events with the position of their cell, NULL when the cell
    is missing. The nearest located event before and after each event at a
    missing cell are its witnesses; a cell takes their most frequent province
    (the smallest text on ties) and their median latitude and longitude.
    """
    place = F.struct("ts", "event_id", "province", "lat", "lon")
    ev = located.dropDuplicates(["event_id"]).select(
        "imsi", F.to_date("ts").alias("_day"), "ts", "event_id", "lac", "cell",
        F.when(F.col("lat").isNotNull(), place).alias("place"),
    )
    day = Window.partitionBy("imsi", "_day")
    forwards = day.orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    backwards = day.orderBy(F.col("ts").desc(), F.col("event_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    missing = ev.select(
        "*",
        F.last("place", ignorenulls=True).over(forwards).alias("before"),
        F.last("place", ignorenulls=True).over(backwards).alias("after"),
    ).where(F.col("place").isNull())

    # Where a SIM was last seen before each of its days, and first seen after it.
    days = ev.groupBy("imsi", "_day").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    sim = Window.partitionBy("imsi")
    earlier = sim.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    later = sim.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    around = days.select(
        "imsi", "_day",
        F.last("last", ignorenulls=True).over(earlier).alias("day_before"),
        F.last("first", ignorenulls=True).over(later).alias("day_after"),
    )
    witnesses = F.array(F.coalesce("before", "day_before"), F.coalesce("after", "day_after"))
    return (
        missing.join(around, ["imsi", "_day"])
        .select(pad_code(F.col("lac")).alias("lac5"), pad_code(F.col("cell")).alias("cell5"),
                F.posexplode(witnesses).alias("side", "witness"))
        .groupBy("lac5", "cell5")
        .agg(
            F.count_if(F.col("side") == 0).alias("events"),
            F.count("witness.province").alias("witnesses"),
            F.mode("witness.province", True).alias("province"),
            F.median("witness.lat").alias("lat"),
            F.median("witness.lon").alias("lon"),
        )
    )
