"""Every report with a SQL statement agrees with DuckDB running that statement."""

from __future__ import annotations

import pytest

from tests.comparison import diff_multisets, duck_rows, normalize
from thermograph.plans import report_sql
from thermograph.plans.registry import job_registry

ORDERED = {"yearly_mean", "preview_yearly_mean", "yearly_extremes", "yearly_summary",
           "hottest_stations_sorted", "collection_yearly_mean", "collection_yearly_extremes",
           "collection_yearly_mean_latest", "lines_to_yearly_report", "yearly_extremes_text_ids"}


@pytest.mark.parametrize("name", report_sql.available())
def test_report_matches_sql(spark, sf001, name):
    result = job_registry()[name](spark, sf001)
    got = [tuple(r) for r in result.collect()]
    want = duck_rows(sf001, report_sql.load(name))
    extra, missing = diff_multisets(got, want)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
    if name in ORDERED:
        assert normalize(got) == normalize(want)


@pytest.mark.parametrize("name", report_sql.available())
def test_report_matches_sql_on_dirty_tables(spark, test_data_root, name):
    data_dir = test_data_root.rstrip("/") + "/odd"
    got = [tuple(r) for r in job_registry()[name](spark, data_dir).collect()]
    extra, missing = diff_multisets(got, duck_rows(data_dir, report_sql.load(name)))
    assert not extra and not missing
