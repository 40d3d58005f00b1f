"""Publishing to a relational table and copying tables with conformed names and values (in-process Derby)."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from subscriber_analytics.plans import jobs
from subscriber_analytics.sources import jdbc

from .compare import assert_same_rows


def _url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"


def test_publish_replaces_table_and_reads_back(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    url = _url()
    props = jdbc.LOCAL_JDBC_PROPERTIES
    # earlier contents that must disappear
    spark.createDataFrame([("old", 1)], ["province", "band"]).write.jdbc(url, "report_charge", properties=props)
    back = jobs.publish_report_table(spark, source, url=url, properties=props)
    want = jobs.charge_segment_report_frame(spark, source)
    assert back.columns == want.columns
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("name", ["report charge", "x;DROP TABLE y", "1abc", "a.b.c", ""])
def test_publish_rejects_odd_names(spark, data_root, name):
    with pytest.raises(ValueError):
        jobs.publish_report_table(spark, os.path.join(data_root, "sf0.001"), table=name, url=_url())


def test_conform_values_keeps_every_row(spark, data_root):
    out = jobs.conform_values(spark, os.path.join(data_root, "odd"))
    assert out.where(F.col("table_name") == "subscribers").where(F.col("msisdn").isNull()).count() == 0
    assert out.agg(F.max(F.length("address"))).first()[0] <= 255


def test_published_report_keeps_its_order(spark, data_root):
    back = jobs.publish_report_table(spark, os.path.join(data_root, "sf0.01"), url=_url())
    keys = [(r.month, r.province or "", r.band, r.reg_year or "") for r in back.collect()]
    assert keys == sorted(keys)


def test_target_comes_from_session_settings(spark, data_root):
    url = _url()
    settings = {"url": url, "driver": jdbc.LOCAL_JDBC_PROPERTIES["driver"], "password": "made up for the test"}
    try:
        for name, value in settings.items():
            spark.conf.set(jdbc.TARGET_SETTINGS + name, value)
        assert jdbc.session_target(spark) == (settings.pop("url"), settings)
        report = jobs.charge_segment_report(spark, os.path.join(data_root, "sf0.001"))
    finally:
        for name in ("url", *settings):
            spark.conf.unset(jdbc.TARGET_SETTINGS + name)
    assert jdbc.count_rows(spark, url, "report_charge", jdbc.LOCAL_JDBC_PROPERTIES) == report.count() > 0
    assert jdbc.session_target(spark) == (jdbc.LOCAL_JDBC_URL, jdbc.LOCAL_JDBC_PROPERTIES)


@pytest.mark.parametrize("column", ["name", "n"])
def test_tables_are_read_in_ranges_without_loss_or_repeats(spark, column):
    url = _url()
    names = ["O'Hara", "ång", "b", "B", "", None, "b", "z"] * 9 + [None] * 20
    rows = [(name, None if name is None else i % 17) for i, name in enumerate(names)]
    spark.createDataFrame(rows, "name string, n int").write.jdbc(url, "ranged", properties=jdbc.LOCAL_JDBC_PROPERTIES)
    back = jdbc.read_jdbc(spark, url, "ranged", jdbc.LOCAL_JDBC_PROPERTIES, split_on=column, num_partitions=5)
    assert back.rdd.getNumPartitions() > 2
    assert_same_rows([tuple(r) for r in back.collect()], rows)
    assert max(back.rdd.glom().map(len).collect()) < len(rows) / 2
    empty = back.where("1 = 0")
    empty.write.jdbc(url, "nothing", properties=jdbc.LOCAL_JDBC_PROPERTIES)
    assert jdbc.read_jdbc(spark, url, "nothing", jdbc.LOCAL_JDBC_PROPERTIES, split_on=column).count() == 0
