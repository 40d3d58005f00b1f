"""Jobs whose rule is easiest to state in plain Python, checked row by row over a whole table."""

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq

from subscriber_analytics.plans import jobs


def jvm_hash(s: str) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split():
        h = (31 * h + int(unit, 16)) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_keyed_daily_usage_codes(spark, data_root):
    for folder in ("sf0.01", "odd"):
        got = jobs.keyed_daily_usage(spark, os.path.join(data_root, folder)).collect()
        assert got
        for r in got:
            text = f"msisdn:{'null' if r.msisdn is None else r.msisdn},date:{'null' if r.day is None else r.day}"
            assert r.code == jvm_hash(text)


def _reasons(row) -> list[str]:
    out = []
    begin = row["begin_date"]
    day = None if begin is None else begin.strip("".join(chr(i) for i in range(0x21)))[:8]
    good_day = False
    if day is not None and re.fullmatch(r"[0-9]{8}", day):
        try:
            dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
            good_day = True
        except ValueError:
            good_day = False
    if not good_day:
        out.append("bad_day")
    b = row["balances_info"]
    if b is None or b == "":
        out.append("no_balances")
    ws = "".join(chr(i) for i in range(0x21))
    for piece in (b or "").split("]"):
        parts = piece.strip(ws).split("~")
        account = parts[0].strip(ws).replace("[", "")
        amount = parts[2].strip(ws) if len(parts) > 2 else None
        if account in {"1", "2", "162", "4", "142", "62"}:
            if amount is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", amount):
                out.append("balance_stopped")
                break
    a = row["a_subs"]
    if a is None or not re.fullmatch(r"[0-9]+", a):
        out.append("bad_number")
    return sorted(out)


def test_quarantine_reasons(spark, data_root):
    source = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(source, "raw_data_charges.parquet")).to_pylist()
    want = sorted((r["a_subs"] or "", r["begin_date"] or "", tuple(_reasons(r))) for r in rows)
    got = sorted((r.a_subs or "", r.begin_date or "", tuple(r.reasons))
                 for r in jobs.quarantine_raw_data_charges(spark, source).collect())
    assert got == want


def test_mobility_from_kept_events(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    kept = sorted((r.asDict() for r in jobs.clean_location_traces(spark, source).collect()),
                  key=lambda r: (r["imsi"], r["ts"], r["event_id"]))
    want = {}
    last = {}
    rad = math.pi / 180
    for e in kept:
        key = (e["imsi"], e["ts"].date())
        agg = want.setdefault(key, {"events": 0, "km": 0.0, "speed": None, "prov": set()})
        agg["events"] += 1
        if e["province"] is not None:
            agg["prov"].add(e["province"])
        p = last.get(e["imsi"])
        if p is not None:
            a = math.sin((e["lat"] - p["lat"]) * rad / 2) ** 2 + math.cos(p["lat"] * rad) * math.cos(
                e["lat"] * rad) * math.sin((e["lon"] - p["lon"]) * rad / 2) ** 2
            km = 6371 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))
            agg["km"] += km
            secs = (e["ts"] - p["ts"]).total_seconds()
            if secs > 0:
                speed = km / (secs / 3600)
                agg["speed"] = speed if agg["speed"] is None else max(agg["speed"], speed)
        last[e["imsi"]] = e
    got = {(r.imsi, r.day): r for r in jobs.subscriber_mobility_daily(spark, source).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.events == w["events"] and g.provinces == len(w["prov"])
        assert math.isclose(g.distance_km, w["km"], rel_tol=1e-9, abs_tol=1e-9)
        assert (g.max_speed_kmh is None) == (w["speed"] is None)
        if w["speed"] is not None:
            assert math.isclose(g.max_speed_kmh, w["speed"], rel_tol=1e-9)
