"""Expected rows of the station reports, written out by hand: ties, nulls, NaN and the trusted boundary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN, NAN, NULLS, readings
from tests.helpers import bag, rows
from thermograph.operators import aggregates as agg
from thermograph.operators import extremes as ext
from thermograph.operators import lookup
from thermograph.plans import jobs

EXPECTED = [
    (lambda df: lookup.station_lookup(df, 2000, 30.0), [(2,), (10,), (10,), (10,), (7,)]),
    (lambda df: lookup.trusted_station_lookup(df, 2000, 30.0), [(2,), (10,), (10,), (10,)]),
    (lambda df: lookup.station_lookup(df, 2003, 4.0), [(2,), (None,)]),
    (lambda df: lookup.trusted_station_lookup(df, 2005, 1.0), [(7,)]),
    (ext.readings_at_yearly_max, [(3, 2000, 35.0, 0.94), (5, 2001, -2.5, 0.97), (6, 2002, 12.0, 0.8), (12, 2002, 12.0, 0.1),
                                  (3, 2003, 9.0, None), (6, 2005, NAN, 0.99)]),
    (agg.yearly_max_min, [(2000, 35.0, -5.0), (2001, -2.5, -2.5), (2002, 12.0, 12.0), (2003, 9.0, 4.0), (None, 50.0, 50.0),
                          (2004, None, None), (2005, NAN, 1.0)]),
    (agg.station_peaks, [(2000, 2, 30.0), (2000, 10, 30.0), (2000, 4, -5.0), (2001, 5, -2.5), (2003, 1, None), (2003, 2, 4.0),
                         (2003, None, 4.0), (None, 4, 50.0), (2004, 5, None), (2005, 6, NAN), (2005, 7, 1.0)]),
    (agg.max_of_station_peaks, [(2000, 30.0), (2001, -2.5), (2003, 4.0), (None, 50.0), (2004, None), (2005, NAN)]),
    (agg.duplicate_readings, [(10, 2000, 30.0, 0.99, 2)]),
    (lambda df: ext.top_k_station_peaks(df.where("year = 2000"), k=1).drop("rank"), [(2000, 2, 30.0), (2000, 10, 30.0)]),
]


@pytest.mark.parametrize("number", range(len(EXPECTED)))
def test_report_gives_the_expected_rows(spark, number):
    report, expected = EXPECTED[number]
    assert bag(report(readings(spark, GOLDEN + NULLS).repartition(3))) == bag(expected)


def test_distinct_readings_keep_one_copy_of_each(spark):
    data = GOLDEN + NULLS + [(None, None, NAN, None)] * 3 + [(5, 2001, -2.5, 0.97)]
    assert bag(agg.distinct_readings(readings(spark, data))) == bag([*dict.fromkeys(GOLDEN + NULLS), (None, None, NAN, None)])


def test_preview_gives_the_first_rows_in_order(spark, scratch):
    many = [(1, year, float(year), 0.95) for year in range(2030, 1990, -1)] + [(1, 1980, 5.0, 0.94), (1, None, 7.0, 1.0)]
    readings(spark, many).repartition(4).write.parquet(f"{scratch}/station_readings.parquet")
    assert rows(jobs.preview_yearly_mean(spark, scratch)) == [(None, 7.0), *[(year, float(year)) for year in range(1991, 2010)]]
    assert rows(agg.preview(readings(spark, GOLDEN), [F.desc("temperature"), "station_id"], 2)) == [(3, 2000, 35.0, 0.94), (2, 2000, 30.0, 0.95)]
