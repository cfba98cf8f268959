"""The (year, station) rollup merges exactly and feeds the same reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.fixtures import GOLDEN, NULLS, readings
from tests.helpers import bag
from thermograph.operators import aggregates as agg
from thermograph.operators import extremes as ext
from thermograph.operators import rollup
from thermograph.plans import jobs


def test_merged_rollups_equal_rollup_of_union(spark, sf001):
    df = jobs._readings(spark, sf001)
    old, new = df.where(F.col("year") < 2000), df.where(~(F.col("year") < 2000) | F.col("year").isNull())
    merged = rollup.merge_rollups(rollup.station_year_rollup(old), rollup.station_year_rollup(new))
    whole = rollup.station_year_rollup(df)
    keys = ["year", "station_id"]
    exact = [c for c in rollup.ROLLUP_COLUMNS if c != "trusted_sum"]
    assert bag(merged.select(*keys, *exact)) == bag(whole.select(*keys, *exact))
    sums = merged.join(whole.withColumnRenamed("trusted_sum", "w"), keys, "full_outer")
    off = sums.where(F.abs(F.col("trusted_sum") - F.col("w")) > 1e-6 * F.abs(F.col("w")) + 1e-9)
    assert off.count() == 0


def test_reports_from_merged_rollup(spark):
    first, second = readings(spark, GOLDEN), readings(spark, NULLS)
    merged = rollup.merge_rollups(rollup.station_year_rollup(first),
                                  rollup.station_year_rollup(second))
    both = first.unionByName(second)
    assert bag(rollup.yearly_mean_from_rollup(merged)) == bag(agg.yearly_mean(both))
    assert bag(rollup.stations_at_extreme(merged, "max_temp")) == bag(ext.hottest_stations(both))
    assert bag(rollup.yearly_summary_from_rollup(merged)) == bag(ext.yearly_summary(both))
