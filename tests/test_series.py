"""Trends, estimates and level shifts of station series against plain Python."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np

from tests.fixtures import NAN, readings
from tests.helpers import bag
from thermograph.operators import series, suspects


def _values(rows):
    """Mean per station and year of the rows that count."""
    groups = {}
    for station, year, temperature, quality in rows:
        if None not in (station, year, temperature, quality) and math.isfinite(temperature) and not quality < 0.95:
            groups.setdefault((station, year), []).append(temperature)
    return {k: statistics.fmean(v) for k, v in groups.items()}


def _sample(seed):
    rng = random.Random(seed)
    rows = []
    for station in range(12):
        shift = rng.choice([0, 4])
        for year in range(1950, 1990):
            if rng.random() < 0.6:
                base = station + math.sin(year) + (shift if year > 1970 else 0)
                rows += [(station, year, round(base + rng.gauss(0, 0.4), 1), rng.choice([0.95, 0.97, NAN])) for _ in range(rng.randrange(1, 4))]
    rows += [(99, 2005, 1.0, 1.0), (99, 2006, 3.0, 1.0), (3, 2005, NAN, 1.0), (3, 2006, 5.0, 0.9), (None, 1950, 5.0, 1.0), (4, None, 5.0, 1.0)]
    rows += [(50, year, 7.0, 1.0) for year in range(1950, 1965)]
    return rows


def _fit(values):
    """Fitted value of every station and year, from the full table of equations."""
    stations, years = (sorted({k[i] for k in values}) for i in (0, 1))
    table = np.zeros((len(values), len(stations) + len(years)))
    for row, (station, year) in enumerate(values):
        table[row, stations.index(station)] = table[row, len(stations) + years.index(year)] = 1
    found = np.linalg.lstsq(table, np.array(list(values.values())), rcond=None)[0]
    return dict(zip(stations, found, strict=False)), dict(zip(years, found[len(stations):], strict=True))


def test_estimates_equal_those_of_the_full_equations(spark):
    rows = _sample(1)
    values = _values(rows)
    station_level, year_level = _fit(values)
    got = {(r.station_id, r.year): r.estimate for r in series.missing_year_estimates(readings(spark, rows)).collect()}
    assert set(got) == {(s, y) for s in station_level for y in year_level} - set(values)
    for (station, year), estimate in got.items():
        if (station == 99) == (year > 2000):
            assert abs(estimate - station_level[station] - year_level[year]) < 1e-6
        else:
            assert estimate is None


def test_trends_equal_those_of_all_pairs(spark):
    rows = _sample(2)
    by_station = {}
    for (station, year), value in sorted(_values(rows).items()):
        by_station.setdefault(station, []).append((year, value))
    expected = {}
    for station, values in by_station.items():
        n = len(values)
        if n < 10:
            continue
        pairs = [(b[1] - a[1], b[0] - a[0]) for i, a in enumerate(values) for b in values[i + 1:]]
        s = sum((d > 1e-9) - (d < -1e-9) for d, _ in pairs)
        groups, last = [], -math.inf
        for v in sorted(v for _, v in values):
            if v - last > 1e-9:
                groups.append(0)
            groups[-1] += 1
            last = v
        variance = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in groups)) / 18
        p = 2 * (1 - statistics.NormalDist().cdf((abs(s) - 1) / math.sqrt(variance))) if s else 1.0
        expected[station] = (n, statistics.median(d / y for d, y in pairs) * 10, p)
    got = {r[0]: tuple(r)[1:] for r in series.station_trends(readings(spark, rows)).collect()}
    assert set(got) == set(expected) and got[50] == (15, 0.0, 1.0)
    for station, want in expected.items():
        assert np.allclose(got[station], want, atol=2e-6)


def _cut(values, start=0):
    """First years of the runs of a list of differences, by trying every cut."""
    n, best = len(values), (10.0, None)
    if n >= 10 and max(values) - min(values) > 1e-6:
        total = n * statistics.pvariance(values)
        for k in range(5, n - 4):
            inner = sum(len(part) * statistics.pvariance(part) for part in (values[:k], values[k:]))
            if (score := n * (total - inner) / total) > best[0] + 1e-9:
                best = (score, k)
    k = best[1]
    return [start] if k is None else _cut(values[:k], start) + _cut(values[k:], start + k)


def test_level_shifts_are_found_and_corrected(spark):
    rows = _sample(3)
    values = _values(rows)
    _, year_level = _fit(values)
    found = {}
    for r in series.homogenized_series(readings(spark, rows)).collect():
        found.setdefault(r.station_id, []).append((r.year, r.mean_temp, r.segment, r.adjusted_temp))
    assert any(max(x[2] for x in s) > 1 for s in found.values())
    for station, got in found.items():
        years = sorted(y for s, y in values if s == station)
        d = [values[station, y] - year_level[y] for y in years]
        starts = [*_cut(d), len(d)]
        runs = [d[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        want = [(n, statistics.fmean(runs[-1]) - statistics.fmean(run)) for n, run in enumerate(runs, 1) for _ in run]
        for year, (n, change), row in zip(years, want, sorted(got), strict=True):
            assert (row[0], row[2]) == (year, n) and abs(row[1] - values[station, year]) < 1e-7
            assert abs(row[3] - values[station, year] - change) < 1e-6


def test_suspect_readings_are_set_apart(spark):
    rows = [(1, 2000, t, 1.0) for t in (10.0, 10.0, 11.0, 12.0, 17.9, 18.0, 999.9, 999.9, -math.inf, NAN, None)]
    rows += [(2, None, NAN, None), (None, 2000, 999.9, 0.0), (3, 2000, 5.0, 1.0)]
    flagged = suspects.flag_suspects(readings(spark, rows))
    assert flagged.count() == len(rows)
    # Median of the finite ones is 14.95, the median distance from it 4.45.
    assert bag(flagged.where("suspect").select("station_id", "temperature", "station_median", "station_spread")) == bag(
        [(1, 999.9, 14.95, 4.45)] * 2 + [(1, -math.inf, 14.95, 4.45), (1, NAN, 14.95, 4.45), (2, NAN, None, None)])


def test_no_readings_give_no_rows(spark):
    empty = readings(spark, [(1, 2000, None, 1.0)])
    for result in (series.station_trends(empty), series.missing_year_estimates(empty), series.homogenized_series(empty)):
        assert result.count() == 0
