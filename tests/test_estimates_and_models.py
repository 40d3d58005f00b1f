"""Approximate queries against exact counts, and the learned jobs against their quality bars."""

import os

import numpy as np
from pyspark.sql import functions as F

from subscriber_analytics.functions.numeric_text import canonical_number
from subscriber_analytics.plans import jobs
from subscriber_analytics.sources.tables import Tables


def _src(data_root, sf="sf0.01"):
    return os.path.join(data_root, sf)


def test_active_estimate_close_to_exact(spark, data_root):
    s = _src(data_root)
    exact = {(r.province, r.month): r.active for r in jobs.province_activity_report(spark, s).collect()}
    est = {(r.province, r.month): r.active_estimate for r in jobs.approx_active_subscribers(spark, s).collect()}
    assert set(exact) == set(est)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_contacts_estimate(spark, data_root):
    s = _src(data_root)
    calls = Tables(spark, s).calls.where(F.col("call_type").isin("MOC", "SMO"))
    exact = (
        calls.select(canonical_number(F.col("a_subs")).alias("n"), canonical_number(F.col("b_subs")).alias("b"))
        .where(F.col("n").isNotNull() & F.col("b").isNotNull())
        .groupBy("n").agg(F.countDistinct("b").alias("c"))
    )
    truth = {r.n: r.c for r in exact.collect()}
    got = {r.number: r.contacts_estimate for r in jobs.approx_distinct_contacts(spark, s).collect()}
    assert set(truth) == set(got)
    for k, c in truth.items():
        if c < 20:
            assert abs(got[k] - c) <= 1
    assert sum(abs(got[k] - c) / c <= 0.05 for k, c in truth.items()) >= 0.95 * len(truth)


def test_quantiles_are_close_in_rank(spark, data_root):
    s = _src(data_root)
    months = jobs.spend_bands(spark, s).toPandas()
    for r in jobs.approx_spend_quantiles(spark, s).collect():
        values = sorted(months[months.month == r.month].core_total)
        n = len(values)
        assert r.subscriber_months == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_and_top_callers(spark, data_root):
    s = _src(data_root)
    counts = jobs.consolidate_numbers(spark, s).toPandas()
    known = counts[counts.number.notna()]
    total = known.rows.sum()
    heavy = {r.number: r.share_estimate for r in jobs.heavy_hitter_numbers(spark, s).collect()}
    for row in known.itertuples():
        share = row.rows / total
        if share >= 0.01:
            assert abs(heavy[row.number] - share) <= 0.001
        if share < 0.009:
            assert row.number not in heavy
    top = jobs.top_callers(spark, s).toPandas()
    expected = known.sort_values(["rows", "number"], ascending=[False, True]).head(20)
    assert list(top.number) == list(expected.number)
    assert list(top["rank"]) == list(range(1, 21))
    assert abs(top.share.iloc[0] - expected.rows.iloc[0] / counts.rows.sum()) < 1e-12


def test_band_forecast_better_than_latest_band(spark, data_root):
    s = _src(data_root)
    months = jobs.spend_bands(spark, s).toPandas()
    pred = jobs.spend_band_forecast(spark, s).toPandas().set_index("msisdn").predicted_band
    actual = months[months.month == "201712"].set_index("msisdn").band
    history = months[(months.month >= "201701") & (months.month <= "201711")].sort_values("month")
    latest = history.groupby("msisdn").band.last()
    assert set(pred.index) == set(actual.index) & set(latest.index)
    assert pred.between(0, 21).all()
    assert (pred - actual[pred.index]).abs().mean() < (latest[pred.index] - actual[pred.index]).abs().mean()
