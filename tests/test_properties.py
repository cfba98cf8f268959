"""Operators agree with brute-force Python on random small tables."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.fixtures import readings
from tests.helpers import bag
from thermograph.operators import aggregates as agg
from thermograph.operators import extremes as ext
from thermograph.operators import quantiles

NAN, INF = float("nan"), float("inf")

station = st.one_of(st.none(), st.integers(1, 4))
year = st.one_of(st.none(), st.integers(2000, 2002))
temperature = st.one_of(st.none(), st.sampled_from([NAN, INF, -INF, -0.0, 0.0, 1.5, 50.0, -50.0]))
quality = st.one_of(st.none(), st.sampled_from([NAN, 0.5, 0.95, 0.99, 9.5]))
table = st.lists(st.tuples(station, year, temperature, quality), max_size=25)


def key(t):
    """Sort key: NaN above every number."""
    return (1, 0.0) if math.isnan(t) else (0, t)


def trusted(q):
    return q is not None and (math.isnan(q) or q >= 0.95)


def top(values, largest=True):
    return (max if largest else min)(values, key=key)


def same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def brute_members(rows, largest=True, gate=False, with_quality=False):
    by_year = defaultdict(list)
    for s, y, t, q in rows:
        if y is not None and t is not None and (not gate or trusted(q)):
            by_year[y].append((s, t, q))
    out = set()
    for y, items in by_year.items():
        best = top([t for _, t, _ in items], largest)
        for s, t, q in items:
            if same(t, best):
                out.add((y, s, best, q) if with_quality else (y, s, best))
    return bag([tuple(r) for r in out])


def _first_station(items, value):
    return min((s for s, t in items if same(t, value) and s is not None), default=None)


def brute_first_stations(rows):
    by_year = defaultdict(list)
    for s, y, t, _ in rows:
        if y is not None and t is not None:
            by_year[y].append((s, t))
    out = []
    for y, items in by_year.items():
        hi, lo = top([t for _, t in items]), top([t for _, t in items], False)
        out.append((y, _first_station(items, hi), hi, _first_station(items, lo), lo))
    return bag(out)


def ieee_mean(values):
    """Mean under IEEE rules: NaN or both infinities give NaN, one infinity wins."""
    if any(math.isnan(v) for v in values) or (INF in values and -INF in values):
        return NAN
    if INF in values or -INF in values:
        return INF if INF in values else -INF
    return math.fsum(values) / len(values)


def brute_mean(rows):
    groups = defaultdict(list)
    for s, y, t, q in rows:
        if trusted(q):
            groups[y].append(t)
    out = []
    for y, ts in groups.items():
        vals = [t for t in ts if t is not None]
        out.append((y, ieee_mean(vals) if vals else None))
    return bag(out)


def brute_median(rows):
    groups = defaultdict(list)
    for s, y, t, q in rows:
        if y is not None and t is not None and trusted(q):
            groups[y].append(t)
    out = []
    for y, ts in groups.items():
        ts = sorted(ts, key=key)
        n = len(ts)
        a, b = ts[(n - 1) // 2], ts[n // 2]
        out.append((y, a if a == b or (math.isnan(a) and math.isnan(b)) else (a + b) / 2))
    return bag(out)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(table)
def test_extremes_match_brute_force(spark, rows):
    df = readings(spark, rows)
    assert bag(ext.hottest_stations(df)) == brute_members(rows)
    assert bag(ext.coldest_stations(df)) == brute_members(rows, largest=False)
    assert bag(ext.hottest_trusted_stations(df)) == brute_members(rows, gate=True)
    assert bag(ext.top_station_peaks(df)) == brute_members(rows, gate=True)
    assert bag(ext.hottest_trusted_readings(df)) == brute_members(rows, gate=True,
                                                                  with_quality=True)
    assert bag(ext.yearly_extremes(df)) == brute_first_stations(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(table)
def test_means_and_medians_match_brute_force(spark, rows):
    df = readings(spark, rows)
    assert bag(agg.yearly_mean(df)) == brute_mean(rows)
    assert bag(quantiles.yearly_median(df)) == brute_median(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(table)
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = readings(spark, rows)
    spread = df.repartition(5)
    doubled = df.unionByName(df)
    assert bag(ext.yearly_extremes(spread)) == bag(ext.yearly_extremes(df))
    assert bag(ext.hottest_stations(doubled)) == bag(ext.hottest_stations(df))
    assert bag(ext.annotate_hottest(spread)) == bag(ext.annotate_hottest(df))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(table)
def test_reports_agree_with_each_other(spark, rows):
    df = readings(spark, rows)
    stations = bag(ext.hottest_trusted_stations(df))
    assert stations == bag(ext.top_station_peaks(df))
    per_quality = ext.hottest_trusted_readings(df).select("year", "station_id", "temperature")
    assert stations == bag(per_quality.distinct())
    hottest = bag(ext.hottest_stations(df))
    coldest = bag(ext.coldest_stations(df))
    for year, max_id, max_temp, min_id, min_temp in bag(ext.yearly_extremes(df)):
        assert (year, max_id, max_temp) in hottest
        assert (year, min_id, min_temp) in coldest
