"""Physical plans: no pair-producing joins, Python only where a rule needs it, filters pushed to the scan."""

import contextlib
import io
import os

import pytest

from subscriber_analytics.plans import jobs

# Jobs that write tables or run iterations return results read back; their plans are checked elsewhere.
WRITING = {
    "charge_segment_report", "publish_report_table", "backup_table", "ingest_subscribers", "ingest_devices",
    "ingest_data_charges", "quarantine_raw_data_charges", "call_graph_components", "call_graph_rank",
    "churn_prediction", "subscriber_segmentation", "conform_columns", "backup_warehouse", "pseudonymised_feeds",
}
PYTHON_ALLOWED = {"clean_location_traces", "subscriber_mobility_daily", "province_travel_flows"}
PLANNED = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    and n not in WRITING
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    if name not in PYTHON_ALLOWED:
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in text, f"{name} runs Python: {python_node}"


def test_year_filter_reaches_scan(spark, data_root):
    text = plan_text(jobs.monthly_voice_sms(spark, os.path.join(data_root, "sf0.001")))
    assert "StringStartsWith(activity_date,2017)" in text
    scan = text[text.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].split("\n")[0]
    assert "lac" not in read_schema and "start_time" not in read_schema
