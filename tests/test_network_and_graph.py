"""Trace cleaning, hops and call-graph algorithms against plain-Python versions."""

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from subscriber_analytics.operators import graph, network
from subscriber_analytics.plans import jobs
from subscriber_analytics.sources.tables import SCHEMAS

T0 = dt.datetime(2017, 12, 1, 8, 0, 0)
KM_PER_DEG = 6371.0 * math.pi / 180


def located(spark, rows):
    cols = ["event_id", "imsi", "ts", "message", "tmsi", "lac", "cell", "province", "lat", "lon"]
    return spark.createDataFrame(rows, cols).withColumn("ts", F.col("ts").cast("timestamp"))


def test_five_event_example(spark):
    kms = [0, 0, 30, 1, 2]
    rows = [
        (i + 1, "452040000000001", T0 + dt.timedelta(hours=i), "BSSAP_SRV_REQ", "T1", "7", "1", "P", 10.0, k / KM_PER_DEG)
        for i, k in enumerate(kms)
    ]
    # a re-delivered copy of the fourth event must not change anything
    rows.append(rows[3])
    kept = network.clean_location_traces(located(spark, rows))
    assert sorted(r.event_id for r in kept.collect()) == [2, 5]


def _walk(trace):
    """Plain restatement of the cleaning rule over one sorted trace of dicts."""
    def dist(a, b):
        r = math.pi / 180
        x = math.sin((b["lat"] - a["lat"]) * r / 2) ** 2 + math.cos(a["lat"] * r) * math.cos(b["lat"] * r) * math.sin(
            (b["lon"] - a["lon"]) * r / 2) ** 2
        return 6371 * 2 * math.atan2(math.sqrt(x), math.sqrt(1 - x))

    def jump(a, b):
        d = dist(a, b)
        secs = (b["ts"] - a["ts"]).total_seconds()
        speed = math.inf if secs == 0 else d / (secs / 3600)
        return d > 20 or (d > 10 and speed > 50)

    kept, last, prev = [], None, None
    for e in trace:
        checked = (e["message"] in {f"{p}_{k}" for p in ("BSSAP", "RANAP")
                                     for k in ("SRV_REQ", "LU_REQ", "IMSI_ATTACH", "IMSI_DETACH")}
                   and e["tmsi"] is not None and e["tmsi"].strip() != "null")
        if not checked:
            keep = True
        elif prev is None or prev["tmsi"] != e["tmsi"]:
            keep = False
        elif last is None:
            keep = True
        else:
            keep = not (jump(last, e) or jump(prev, e))
        if keep:
            kept.append(e["event_id"])
            last = e
        prev = e
    return kept


def test_cleaning_matches_plain_walk(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    loc = jobs.locate_events(spark, source).where(F.col("lat").isNotNull()).dropDuplicates(["event_id"])
    rows = [r.asDict() for r in loc.collect()]
    traces = {}
    for r in sorted(rows, key=lambda r: (r["imsi"], r["ts"], r["event_id"])):
        traces.setdefault(r["imsi"], []).append(r)
    expected = sorted(e for t in traces.values() for e in _walk(t))
    got = sorted(r.event_id for r in jobs.clean_location_traces(spark, source).collect())
    assert got == expected


def test_hops_match_pandas(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    pdf = jobs.locate_events(spark, source).toPandas()
    pdf = pdf[pdf.lat.notna()].drop_duplicates("event_id").sort_values(["imsi", "ts", "event_id"])
    prev = pdf.groupby("imsi")[["event_id", "ts", "lat", "lon"]].shift()
    pdf = pdf.assign(prev_id=prev.event_id, prev_ts=prev.ts, prev_lat=prev.lat, prev_lon=prev.lon)
    pdf = pdf[pdf.prev_id.notna()]
    got = {r.event_id: r for r in jobs.movement_hops(spark, source).collect()}
    assert len(got) == len(pdf)
    r = math.pi / 180
    for row in pdf.itertuples():
        hop = got[row.event_id]
        assert hop.prev_event_id == int(row.prev_id)
        elapsed = (row.ts - row.prev_ts).total_seconds()
        assert abs(hop.elapsed_s - elapsed) < 1e-6
        a = math.sin((row.lat - row.prev_lat) * r / 2) ** 2 + math.cos(row.prev_lat * r) * math.cos(
            row.lat * r) * math.sin((row.lon - row.prev_lon) * r / 2) ** 2
        km = 6371 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))
        assert abs(hop.distance_km - math.floor(km * 100 + 0.5) / 100) <= 0.01 + 1e-9
        if elapsed == 0:
            assert hop.speed_kmh is None
        else:
            assert abs(hop.speed_kmh - math.floor(km / (elapsed / 3600) * 100 + 0.5) / 100) <= 0.01 + 1e-6


def test_components_match_union_find(spark):
    # made-up numbers: two communities, a self call, a number with a leading '+'
    calls = spark.createDataFrame(
        [("84900000001", "84900000002", "MOC"), ("84900000002", "84900000003", "SMO"), ("+84900000009", "84900000008",
         "MOC"), ("84900000005", "84900000005", "MOC"), ("84900000003", "84900000001", "MTC"), ("", "84900000004", "MOC")],
        ["a_subs", "b_subs", "call_type"],
    )
    got = {r.number: r.component for r in graph.connected_components(graph.call_graph_rows(calls)).collect()}
    assert got == {
        "84900000001": "84900000001", "84900000002": "84900000001", "84900000003": "84900000001",
        "84900000009": "84900000008", "84900000008": "84900000008", "84900000005": "84900000005",
    }


def test_components_on_table(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = graph.call_graph_rows(spark.read.schema(SCHEMAS["calls"]).parquet(os.path.join(source, "calls.parquet")))
    edges = [(r.src, r.dst) for r in rows.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(g) for g in groups.values() for v in g}
    got = {r.number: r.component for r in jobs.call_graph_components(spark, source).collect()}
    assert got == expected


def test_page_rank_matches_power_iteration(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    rows = graph.call_graph_rows(spark.read.schema(SCHEMAS["calls"]).parquet(os.path.join(source, "calls.parquet")))
    edges = [(r.src, r.dst) for r in rows.collect()]
    names = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b in edges:
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        nxt = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    got = {x.number: x.rank for x in jobs.call_graph_rank(spark, source).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, i in idx.items():
        assert math.isclose(got[v], r[i], rel_tol=1e-3)


def test_chunked_walk_on_made_up_multi_day_traces(spark):
    """Made-up traces over several days: some days hold only checked events, with copies and equal times."""
    import random

    rng = random.Random(5)
    rows = []
    eid = 0
    for sim in range(6):
        imsi = f"45204{sim:010d}"
        t = T0
        for day in range(5):
            only_checked = (sim + day) % 2 == 0
            for _ in range(rng.randint(0, 7)):
                eid += 1
                t += dt.timedelta(minutes=rng.choice([0, 3, 40, 300]))
                checked = only_checked or rng.random() < 0.6
                msg = rng.choice(["BSSAP_SRV_REQ", "RANAP_LU_REQ", "BSSAP_IMSI_DETACH"]) if checked else "BSSAP_PAGING"
                tmsi = rng.choice(["T1", "T1", "T1", "T2", None, " null"]) if not only_checked else rng.choice(["T1", "T2"])
                km = rng.choice([0, 1, 5, 15, 30, 80])
                row = (eid, imsi, t, msg, tmsi, "7", "1", "P", 10.0, km / KM_PER_DEG)
                rows.append(row)
                if rng.random() < 0.2:
                    rows.append(row)
            t = T0 + dt.timedelta(days=day + 1, hours=rng.randint(0, 20))
    df = located(spark, rows)
    got = sorted(r.event_id for r in network.clean_location_traces(df).collect())
    by_sim = {}
    seen = set()
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if r[0] in seen:
            continue
        seen.add(r[0])
        by_sim.setdefault(r[1], []).append(dict(zip(["event_id", "imsi", "ts", "message", "tmsi", "lac", "cell",
                                                      "province", "lat", "lon"], r)))
    want = sorted(e for trace in by_sim.values() for e in _walk(trace))
    assert got == want
    assert len(want) > 10


def test_only_events_after_a_dropped_one_stay_open(spark):
    # Made up: after the jump to km 30 the next two depend on each other, all others on the event before them.
    kms = [0, 0, 1, 30, 1, 2, 2, 3]
    rows = [
        (i, "imsi", T0 + dt.timedelta(hours=i), "BSSAP_SRV_REQ" if i else "BSSAP_PAGING", "T1", "7", "1", "P", 10.0, k / KM_PER_DEG)
        for i, k in enumerate(kms)
    ]
    rows.append((20, "other", T0, "BSSAP_SRV_REQ", "T1", "7", "1", "P", 10.0, 0.0))
    for hours in (1, 3, 100):
        judged = {r.event_id: (r.verdict, r.anchor and r.anchor.event_id) for r in network.judged_events(located(spark, rows), hours).collect()}
        assert [judged[i][0] for i in range(8)] == ["keep", "keep", "keep", "drop", "drop", "open", "open", "open"]
        assert {judged[i][1] for i in (5, 6, 7)} == {2}
        assert judged[20] == ("drop", None)
