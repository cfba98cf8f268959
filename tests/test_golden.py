"""The seven yearly questions on small tables with known answers."""

from __future__ import annotations

from tests.fixtures import GOLDEN, NULLS, readings
from tests.helpers import bag, rows
from thermograph.operators import aggregates as agg
from thermograph.operators import extremes as ext


def test_yearly_mean_golden(spark):
    assert rows(agg.yearly_mean(readings(spark, GOLDEN))) == [(2000, 23.0), (2001, -2.5)]


def test_yearly_extremes_golden(spark):
    assert rows(ext.yearly_extremes(readings(spark, GOLDEN))) == [
        (2000, 3, 35.0, 4, -5.0), (2001, 5, -2.5, 5, -2.5), (2002, 6, 12.0, 6, 12.0)]


def test_hottest_and_coldest_stations_golden(spark):
    df = readings(spark, GOLDEN)
    assert bag(ext.hottest_stations(df)) == bag(
        [(2000, 3, 35.0), (2001, 5, -2.5), (2002, 6, 12.0), (2002, 12, 12.0)])
    assert bag(ext.coldest_stations(df)) == bag(
        [(2000, 4, -5.0), (2000, 11, -5.0), (2001, 5, -2.5), (2002, 6, 12.0), (2002, 12, 12.0)])


def test_trusted_variants_golden(spark):
    df = readings(spark, GOLDEN)
    assert bag(ext.hottest_trusted_readings(df)) == bag(
        [(2000, 2, 30.0, 0.95), (2000, 10, 30.0, 0.96), (2000, 10, 30.0, 0.99),
         (2001, 5, -2.5, 0.97)])
    expected = bag([(2000, 2, 30.0), (2000, 10, 30.0), (2001, 5, -2.5)])
    assert bag(ext.hottest_trusted_stations(df)) == expected
    assert bag(ext.top_station_peaks(df)) == expected


def test_nulls_and_nan(spark):
    df = readings(spark, NULLS)
    assert rows(agg.yearly_mean(df)) == [(None, 50.0), (2003, 4.0), (2004, None), (2005, "NaN")]
    assert rows(ext.yearly_extremes(df)) == [(2003, 3, 9.0, 2, 4.0), (2005, 6, "NaN", 7, 1.0)]
    assert bag(ext.hottest_stations(df)) == bag([(2003, 3, 9.0), (2005, 6, "NaN")])
    assert bag(ext.coldest_stations(df)) == bag(
        [(2003, None, 4.0), (2003, 2, 4.0), (2005, 7, 1.0)])
    assert bag(ext.hottest_trusted_readings(df)) == bag(
        [(2003, None, 4.0, 0.99), (2003, 2, 4.0, 0.99), (2005, 6, "NaN", 0.99)])
    expected = bag([(2003, None, 4.0), (2003, 2, 4.0), (2005, 6, "NaN")])
    assert bag(ext.hottest_trusted_stations(df)) == expected
    assert bag(ext.top_station_peaks(df)) == expected


def test_nan_quality_passes_gate(spark):
    df = readings(spark, NULLS)
    gated = bag(agg.quality_gate(df))
    assert (7, 2005, 1.0, "NaN") in gated
    assert (3, 2003, 9.0, None) not in gated


def test_empty_input_gives_no_rows(spark):
    df = readings(spark, [])
    for result in (agg.yearly_mean(df), ext.yearly_extremes(df), ext.hottest_stations(df),
                   ext.coldest_stations(df), ext.hottest_trusted_readings(df),
                   ext.hottest_trusted_stations(df), ext.top_station_peaks(df)):
        assert result.count() == 0


def test_annotate_keeps_every_row_and_null_year(spark):
    df = readings(spark, NULLS)
    out = rows(ext.annotate_hottest(df))
    assert len(out) == len(NULLS)
    by_key = {(r[0], r[1]): r for r in out}
    assert by_key[(4, None)][4:] == (4, 50.0)
    assert by_key[(5, 2004)][4:] == (None, None)
    assert by_key[(1, 2003)][4:] == (3, 9.0)
    cold = {(r[0], r[1]): r for r in rows(ext.annotate_coldest(df))}
    assert cold[(1, 2003)][4:] == (2, 4.0)


def test_yearly_summary_matches_parts(spark):
    df = readings(spark, GOLDEN)
    summary = {r[0]: r for r in rows(ext.yearly_summary(df))}
    assert summary[2000] == (2000, 8, 5, 23.0, 35.0, 3, -5.0, 4, 30.0)
    assert summary[2002] == (2002, 2, 0, None, 12.0, 6, 12.0, 6, None)
