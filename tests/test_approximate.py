"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.fixtures import readings
from thermograph.operators import aggregates as agg
from thermograph.operators import quantiles
from thermograph.operators.aggregates import counted, quality_gate
from thermograph.plans import jobs


def _positions(sorted_values, value):
    """1-based positions that ``value`` occupies in an ascending list (NaN last)."""
    def same(a):
        return (math.isnan(a) and math.isnan(value)) or a == value
    return [i + 1 for i, v in enumerate(sorted_values) if same(v)]


def _check_quantiles(spark, df):
    result = {r[0]: r for r in quantiles.approx_yearly_quantiles(df).collect()}
    values = {}
    for y, t in counted(quality_gate(df)).select("year", "temperature").collect():
        values.setdefault(y, []).append(t)
    assert set(result) == set(values)
    for y, ts in values.items():
        ts.sort(key=lambda v: (1, 0.0) if math.isnan(v) else (0, v))
        n = len(ts)
        for i, fraction in ((1, 0.5), (2, 0.95)):
            target = max(math.ceil(fraction * n), 1)
            slack = max(0.01 * n, 1)
            got = result[y][i]
            assert any(abs(p - target) <= slack for p in _positions(ts, got)), (y, fraction, got)


def test_quantiles_within_rank_error(spark, sf001):
    _check_quantiles(spark, jobs._readings(spark, sf001))


def test_quantiles_place_nan_last(spark):
    rows = [(1, 2000, float("nan"), 0.99)] * 6 + [(1, 2000, 1.0, 0.99)] * 4
    rows += [(2, 2001, float("inf"), 0.99), (2, 2001, float("nan"), 0.99), (2, 2001, 3.0, 0.99)]
    _check_quantiles(spark, readings(spark, rows))


def test_distinct_stations_within_five_percent(spark, sf001):
    df = jobs._readings(spark, sf001)
    approx = {r[0]: r[1] for r in agg.approx_distinct_stations(df).collect()}
    exact = {r[0]: r[1] for r in df.where(F.col("year").isNotNull()).groupBy("year")
             .agg(F.countDistinct("station_id")).collect()}
    assert set(approx) == set(exact)
    for y, n in exact.items():
        assert math.floor(n * 0.95) <= approx[y] <= math.ceil(n * 1.05)
