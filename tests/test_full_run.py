"""The full pipeline writes the same reports the single jobs compute."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import bag
from thermograph.operators import aggregates as agg
from thermograph.operators import extremes as ext
from thermograph.plans import jobs
from thermograph.operators import rollup
from thermograph.plans.full_run import run_full_report, update_rollup
from thermograph.sources import lines as src_lines
from thermograph.sources import readings as src_readings


def test_full_run_matches_single_reports(spark, sf0001, scratch):
    lines = jobs._lines(spark, sf0001)
    manifest = {r[0]: (r[1], r[2]) for r in run_full_report(spark, lines, scratch).collect()}
    parsed = src_lines.parsed_readings(lines)
    assert manifest["readings"][1] == parsed.count()
    stored = src_readings.scan_readings_table(spark, manifest["readings"][0])
    expected = {
        "yearly_mean": agg.yearly_mean(stored),
        "yearly_extremes": ext.yearly_extremes(stored),
        "hottest_stations": ext.hottest_stations(stored),
        "coldest_stations": ext.coldest_stations(stored),
        "hottest_trusted_readings": ext.hottest_trusted_readings(stored),
        "hottest_trusted_stations": ext.hottest_trusted_stations(stored),
        "top_station_peaks": ext.top_station_peaks(stored),
        "yearly_summary": ext.yearly_summary(stored),
    }
    for name, want in expected.items():
        path, count = manifest[name]
        got = spark.read.parquet(path)
        assert got.columns == want.columns, name
        assert count == got.count(), name
        assert bag(got) == bag(want), name


def test_update_rollup_equals_full_rollup(spark, sf0001, scratch):
    lines = jobs._lines(spark, sf0001)
    cut = lines.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    early = lines.where(F.unix_micros("received_at") <= cut)
    late = lines.where(F.unix_micros("received_at") > cut)
    run_full_report(spark, early, f"{scratch}/first")
    written = update_rollup(spark, f"{scratch}/first/station_year_rollup", late, f"{scratch}/next")
    whole = rollup.station_year_rollup(src_lines.parsed_readings(lines))
    updated = spark.read.parquet(f"{scratch}/next")
    assert written == whole.count()
    cols = ["year", "station_id", "rows", "temps", "trusted_rows", "trusted_temps", "max_temp",
            "min_temp", "trusted_max"]
    assert bag(updated.select(*cols)) == bag(whole.select(*cols))
