"""The current-profile table: merges, and a merge that stops half way."""

import pytest
from pyspark.sql import functions as F

from subscriber_analytics.operators import profiles
from subscriber_analytics.sources import warehouse
from subscriber_analytics.sources.tables import SUBSCRIBER_COLUMNS


def _batch(spark, versions):
    """Made-up profile rows: (number, day of version, name)."""
    rows = spark.createDataFrame(versions, "msisdn string, update_time string, name string")
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in SUBSCRIBER_COLUMNS])


def _names(spark, table):
    return {r["msisdn"]: r["name"] for r in profiles.read_profile_table(spark, table).collect()}


def test_stopped_merge_keeps_all_profiles(spark, monkeypatch):
    table = profiles.create_profile_table(
        spark, warehouse.unique_table_name("profiles"), warehouse.new_work_dir(spark, "profiles"), buckets=4
    )
    numbers = [f"8490{i:07d}" for i in range(40)]
    profiles.upsert_profiles(_batch(spark, [(n, "2017-01-01 00:00:00", "old") for n in numbers]), table)
    newer = _batch(spark, [(n, "2017-02-01 00:00:00", "new") for n in numbers[::2]])

    run, switched = type(spark).sql, []

    def stops_at_second_switch(self, text, *args, **kwargs):
        if text.startswith("ALTER TABLE"):
            switched.append(text)
            if len(switched) == 2:
                raise RuntimeError("stopped")
        return run(self, text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stops_at_second_switch)
        with pytest.raises(RuntimeError, match="stopped"):
            profiles.upsert_profiles(newer, table)
    assert set(_names(spark, table)) == set(numbers)

    want = {n: "old" if i % 2 else "new" for i, n in enumerate(numbers)}
    for _ in range(2):
        profiles.upsert_profiles(newer, table)
        assert _names(spark, table) == want
    profiles.upsert_profiles(newer.limit(0), table)
    assert _names(spark, table) == want
