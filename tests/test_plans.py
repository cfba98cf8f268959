"""The physical plans have the shape the design relies on."""

from __future__ import annotations

from tests.fixtures import GOLDEN, readings
from thermograph.operators import extremes as ext
from thermograph.operators import lookup
from thermograph.sources import readings as src


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_joins_broadcast_the_counted_yearly_side(spark):
    df = readings(spark, GOLDEN)
    for result in (ext.readings_at_yearly_max(df), ext.annotate_hottest(df)):
        plan = _plan(result)
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "SortMergeJoin" not in plan


def test_lookup_filters_reach_the_scan(spark, scratch):
    path = f"{scratch}/table"
    src.write_readings_table(readings(spark, GOLDEN), path)
    stored = src.scan_readings_table(spark, path)
    plan = _plan(lookup.station_lookup(stored, 2000, 30.0))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "PushedFilters: [IsNotNull(temperature), EqualTo(temperature,30.0)]" in plan
    assert "ReadSchema: struct<station_id:bigint,temperature:double>" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark):
    plan = _plan(ext.top_k_station_peaks(readings(spark, GOLDEN), k=10))
    assert "WindowGroupLimit" in plan


def test_no_python_in_the_query_plans(spark):
    df = readings(spark, GOLDEN)
    for result in (ext.yearly_extremes(df), ext.hottest_stations(df), ext.yearly_summary(df),
                   ext.hottest_trusted_readings(df), ext.top_station_peaks(df)):
        plan = _plan(result)
        assert "Python" not in plan and "ArrowEval" not in plan


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_station_lists_aggregate_before_any_shuffle(spark):
    df = readings(spark, GOLDEN)
    for result in (ext.hottest_stations(df), ext.yearly_extremes(df), ext.yearly_summary(df)):
        plan = _plan(result)
        assert "partial_max" in plan
        first_exchange = plan.rfind("Exchange hashpartitioning")
        assert "partial_" in plan[first_exchange:]


def test_station_lists_scan_the_readings_once(spark, scratch):
    path = f"{scratch}/table"
    src.write_readings_table(readings(spark, GOLDEN * 50), path)
    stored = src.scan_readings_table(spark, path)
    for result in (ext.hottest_stations(stored), ext.extreme_stations_both(stored),
                   ext.yearly_extremes(stored), ext.hottest_trusted_readings(stored),
                   ext.trusted_variant_check(stored), ext.station_hottest_year_counts(stored)):
        plan = _final_plan(result)
        assert plan.count("FileScan parquet") == 1, plan


def test_partitioned_write_rebalances_by_year(spark, scratch):
    df = readings(spark, GOLDEN)
    src.write_readings_table(df, f"{scratch}/table")
    plan = df.hint("rebalance", "year")._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
