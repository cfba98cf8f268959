"""Anomalies, records, reporting periods and load changes on small made-up tables."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import NAN, readings
from tests.helpers import bag, rows
from thermograph.operators import climate
from thermograph.schema import DOCUMENTS_SCHEMA
from thermograph.sources.collection import load_changes

INF = float("inf")


def test_anomaly_compares_stations_with_their_own_normals(spark):
    table = readings(spark, [
        (1, 1961, 10.0, 1.0), (1, 1961, 12.0, 0.95), (1, 1990, 13.0, NAN), (1, 1991, 14.0, 1.0),  # normal (11 + 13) / 2
        (2, 1970, 100.0, 1.0), (2, 1991, 99.0, 1.0), (2, 1991, INF, 1.0), (2, 1991, 0.0, 0.94), (2, 1991, 0.0, None),
        (3, 1991, 50.0, 1.0), (None, 1970, 5.0, 1.0), (1, None, 5.0, 1.0), (4, 1970, NAN, 1.0)])
    assert rows(climate.yearly_anomaly(table)) == [(1961, 1, -1.0), (1970, 1, 0.0), (1990, 1, 1.0), (1991, 2, 0.5)]


def test_records_need_an_earlier_year_and_a_strict_excess(spark):
    table = readings(spark, [
        (1, 2000, 5.0, 1.0), (1, 2003, 5.0, 1.0), (1, 2003, 4.0, 1.0), (1, 2004, 6.0, 1.0), (1, 2004, 3.0, 1.0),
        (2, 2003, 9.0, 1.0), (2, 2004, NAN, 1.0), (2, 2004, 99.0, 0.5), (2, 2005, -INF, NAN)])
    assert rows(climate.station_records_by_year(table)) == [(2000, 0, 0, 0), (2003, 1, 0, 1), (2004, 1, 1, 1), (2005, 1, 0, 1)]


def test_periods_are_runs_of_reporting_years(spark):
    table = readings(spark, [
        (1, 2001, 1.0, None), (1, 2000, 1.0, 0.1), (1, 2000, NAN, 1.0), (1, 2003, 1.0, 1.0), (1, 2002, None, 1.0),
        (1, 2010, 1.0, 1.0), (2, 1999, 1.0, 1.0), (None, 1999, 1.0, 1.0)])
    assert bag(climate.station_reporting_periods(table)) == bag(
        [(1, 2000, 2001, 3, None), (1, 2003, 2003, 1, 1), (1, 2010, 2010, 1, 6), (2, 1999, 1999, 1, None)])


def test_changes_turn_the_first_load_into_the_latest(spark):
    def load(file, run, *found):
        return [("x", file, run, dt.datetime(2024, 1, 1), *reading) for reading in found]

    one, two, nan = (1, 2000, 1.0, 1.0), (2, 2000, -0.0, 1.0), (3, 2000, NAN, 1.0)
    table = spark.createDataFrame(
        load("a", 1, one, one, two, nan) + load("a", 5, one, (2, 2000, 0.0, 1.0), nan) + load("a", 7, one, nan)
        + load("b", 6, one), DOCUMENTS_SCHEMA)
    assert bag(load_changes(table)) == bag([("a", 5, *one, 2, 1), ("a", 7, *two, 1, 0)])


def test_empty_tables_give_no_rows(spark):
    table = readings(spark, [])
    for report in (climate.yearly_anomaly, climate.station_records_by_year, climate.station_reporting_periods):
        assert report(table).collect() == []
