"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from subscriber_analytics.plans import jobs
from subscriber_analytics.plans.reference_sql import reference_sql
from subscriber_analytics.streaming import jobs as streaming_jobs

from .compare import assert_same_rows, duckdb_rows

STATEMENTS = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    module = streaming_jobs if name.startswith("streaming_") else jobs
    df = getattr(module, name)(spark, source)
    cols, expected = duckdb_rows(source, STATEMENTS[name])
    assert [c.lower() for c in cols] == df.columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
