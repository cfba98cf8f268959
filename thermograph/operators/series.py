"""Yearly series of stations: trends, level shifts and estimates for missing years.

Readings are first reduced to one mean per station and year.  What follows works
on a station's few yearly values, or on tables with one row per calendar year.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.functions.quality import is_trusted
from thermograph.operators.joins import materialize
from thermograph.operators.suspects import is_finite
from thermograph.schema import STATION_ID, TEMPERATURE, TRUSTED_QUALITY, YEAR

_EQUAL = 1e-9  # yearly values this close count as equal


def station_series(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """(station_id, years, means): the mean trusted finite temperature of each of a station's years, in order."""
    kept = readings.dropna(subset=[STATION_ID, YEAR]).where(is_trusted(min_quality) & is_finite(F.col(TEMPERATURE)))
    means = kept.groupBy(STATION_ID, YEAR).agg(F.avg(TEMPERATURE).alias("mean"))
    series = means.groupBy(STATION_ID).agg(F.array_sort(F.collect_list(F.struct(YEAR, "mean"))).alias("s"))
    return series.select(STATION_ID, F.col(f"s.{YEAR}").alias("years"), F.col("s.mean").alias("means"))


def _trend(years: np.ndarray, means: np.ndarray) -> tuple[float, float]:
    """Median slope of all pairs of years per decade, and the chance of such a rank order without a trend."""
    one, other = np.triu_indices(len(years), 1)
    change = means[other] - means[one]
    slope = float(np.median(change / (years[other] - years[one]))) * 10
    rising = int((change > _EQUAL).sum()) - int((change < -_EQUAL).sum())
    ordered = np.sort(means)
    _, ties = np.unique(np.cumsum(np.r_[0, np.diff(ordered) > _EQUAL]), return_counts=True)
    n = len(years)
    variance = (n * (n - 1) * (2 * n + 5) - int((ties * (ties - 1) * (2 * ties + 5)).sum())) / 18
    chance = math.erfc((abs(rising) - 1) / math.sqrt(2 * variance)) if rising else 1.0
    return slope, chance


@F.arrow_udf(T.StructType([T.StructField("trend", T.DoubleType()), T.StructField("p_value", T.DoubleType())]))
def _trends(years: pa.Array, means: pa.Array) -> pa.Array:
    found = [_trend(np.array(y.as_py()), np.array(m.as_py())) for y, m in zip(years, means, strict=True)]
    trend, chance = zip(*found, strict=True) if found else ((), ())
    return pa.StructArray.from_arrays([pa.array(trend, pa.float64()), pa.array(chance, pa.float64())], ["trend", "p_value"])


def station_trends(readings: DataFrame, min_years: int = 10) -> DataFrame:
    """Per station with enough years: their number, its warming in degrees per decade, and whether that could be chance.

    The trend is the median over all pairs of years, which single odd years do
    not move; ``p_value`` comes from the Mann-Kendall rank test with ties.
    """
    series = station_series(readings).where(F.size("years") >= min_years)
    return series.select(STATION_ID, F.size("years").alias("years"), _trends("years", "means").alias("t")).select(
        STATION_ID, "years", F.round("t.trend", 8).alias("trend"), F.round("t.p_value", 6).alias("p_value"))


class YearLevels:
    """Levels of all years in the least-squares fit of station level plus year level.

    Years that no chain of stations links have levels that cannot be compared;
    ``group`` numbers the linked ones.
    """

    def __init__(self, years: np.ndarray, shared: np.ndarray, excess: np.ndarray, count: np.ndarray) -> None:
        self.years = years
        linked = shared > 0
        self.group = np.arange(len(years))
        while True:  # the smallest number spreads over all links
            lowest = np.where(linked, self.group[None, :], len(years)).min(axis=1, initial=len(years))
            lowest = np.minimum(lowest, self.group)
            if (lowest == self.group).all():
                break
            self.group = lowest
        self.level = np.linalg.lstsq(np.diag(count) - shared, excess, rcond=None)[0]


def fit_year_levels(series: DataFrame) -> YearLevels:
    """Fit over all stations; ``series`` comes from ``station_series``.

    Station levels drop out of the equations, which leaves one for each
    calendar year.  Tasks add up their stations' shares, and only tables of
    years reach the driver.
    """
    years = np.array(sorted(r[0] for r in series.select(F.explode("years")).distinct().collect()), dtype=np.int64)
    size = len(years)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 2))
        for batch in batches:
            for own, means in zip(batch["years"], batch["means"], strict=True):
                at, means = np.searchsorted(years, own.as_py()), np.array(means.as_py())
                sums[np.ix_(at, at)] += 1 / len(at)
                sums[at, size] += means - means.mean()
                sums[at, size + 1] += 1
        row, column = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(sums[row, column])], ["i", "j", "x"])

    sums = np.zeros((size, size + 2))
    for r in series.select("years", "means").mapInArrow(run, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        sums[r.i, r.j] = r.x
    return YearLevels(years, sums[:, :size], sums[:, size], sums[:, size + 1])


def missing_year_estimates(readings: DataFrame) -> DataFrame:
    """(station_id, year, estimate) for every year with trusted readings somewhere but none of the station.

    The estimate is the station's level plus the year's.  It is null if no chain
    of stations and years with readings links the two.
    """
    series = materialize(station_series(readings))
    fit = fit_year_levels(series)

    @F.arrow_udf("array<struct<year:int,estimate:double>>")
    def estimates(own: pa.Array, means: pa.Array) -> pa.Array:
        out = []
        for years, values in zip(own, means, strict=True):
            at = np.searchsorted(fit.years, years.as_py())
            level = float(np.mean(np.array(values.as_py()) - fit.level[at]))
            others = np.setdiff1d(np.arange(len(fit.years)), at)
            linked = fit.group[others] == fit.group[at[0]]
            out.append([{"year": y, "estimate": level + x if ok else None}
                        for y, x, ok in zip(fit.years[others].tolist(), fit.level[others].tolist(), linked.tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("year", pa.int32()), ("estimate", pa.float64())])))

    return series.select(STATION_ID, F.inline(estimates("years", "means"))).select(STATION_ID, YEAR, F.round("estimate", 8).alias("estimate"))


def _segments(values: np.ndarray, least: int, score: float) -> np.ndarray:
    """Number of the run that each value belongs to, after cutting at all clear shifts of level."""
    cuts, open_runs = [], [(0, len(values))]
    while open_runs:
        start, end = open_runs.pop()
        run = values[start:end]
        n = len(run)
        if n < 2 * least or run.max() - run.min() <= 1e-6:
            continue
        at = np.arange(least, n - least + 1)
        centred = run - run.mean()
        left = np.cumsum(centred)[at - 1]
        scores = n * (left**2 / at + left**2 / (n - at)) / (centred**2).sum()
        best = int(np.flatnonzero(scores >= scores.max() - 1e-9)[0])  # equal scores but for rounding: the earliest
        if scores[best] > score:
            cuts.append(start + at[best])
            open_runs += [(start, start + at[best]), (start + at[best], end)]
    return np.searchsorted(np.sort(cuts), np.arange(len(values)), side="right")


def homogenized_series(readings: DataFrame, least_years: int = 5, score: float = 10.0) -> DataFrame:
    """Yearly means of every station, cut where its level shifts against all others, and brought to its latest level.

    Returns station_id, year, mean_temp, segment (from 1) and adjusted_temp.  A
    cut needs ``least_years`` years on both sides and a score above ``score``: the
    number of years times the share of the variance that the two levels explain.
    """
    series = materialize(station_series(readings))
    fit = fit_year_levels(series)

    @F.arrow_udf("array<struct<year:int,mean_temp:double,segment:int,adjusted_temp:double>>")
    def adjusted(own: pa.Array, means: pa.Array) -> pa.Array:
        out = []
        for years, values in zip(own, means, strict=True):
            years, values = years.as_py(), np.array(values.as_py())
            differences = values - fit.level[np.searchsorted(fit.years, years)]
            segment = _segments(differences, least_years, score)
            level = np.bincount(segment, differences) / np.bincount(segment)
            fixed = values + level[-1] - level[segment]
            out.append([{"year": y, "mean_temp": m, "segment": s + 1, "adjusted_temp": a}
                        for y, m, s, a in zip(years, values.tolist(), segment.tolist(), fixed.tolist(), strict=True)])
        kind = pa.struct([("year", pa.int32()), ("mean_temp", pa.float64()), ("segment", pa.int32()), ("adjusted_temp", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return series.select(STATION_ID, F.inline(adjusted("years", "means"))).select(
        STATION_ID, YEAR, F.round("mean_temp", 8).alias("mean_temp"), "segment", F.round("adjusted_temp", 8).alias("adjusted_temp"))
