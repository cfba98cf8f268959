"""Readings that are implausible for their own station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.operators.joins import join_small, materialize
from thermograph.operators.quantiles import exact_median
from thermograph.schema import READING_COLUMNS, STATION_ID, TEMPERATURE

# Scales a median distance to the standard deviation of normally distributed values.
_NORMAL_SCALE = 1.4826


def is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != float("inf"))


def station_spreads(readings: DataFrame, least_spread: float = 1.0) -> DataFrame:
    """(station_id, station_median, station_spread) over all finite temperatures.

    The spread is the median distance from the median, but at least
    ``least_spread``.  Both medians work on distinct values with their counts,
    so a station with many readings is never gathered in one task.
    """
    finite = readings.where(F.col(STATION_ID).isNotNull() & is_finite(F.col(TEMPERATURE)))
    values = materialize(finite.groupBy(STATION_ID, F.col(TEMPERATURE).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    medians = materialize(exact_median(values, STATION_ID))
    distance = F.abs(F.col("value") - F.col("median")).alias("value")
    distances = join_small(values, medians, [STATION_ID]).select(STATION_ID, distance, "n").groupBy(STATION_ID, "value").agg(F.sum("n").alias("n"))
    spreads = exact_median(distances, STATION_ID).select(STATION_ID, F.greatest("median", F.lit(least_spread)).alias("station_spread"))
    return medians.withColumnRenamed("median", "station_median").join(spreads, STATION_ID)


def flag_suspects(readings: DataFrame, deviations: float = 5.0) -> DataFrame:
    """Every reading with its station's median and spread, and whether it is ``suspect``.

    Suspect temperatures are NaN, infinite, or farther from the station's median
    than ``deviations`` times its spread, scaled to a standard deviation.
    Readings without a station or a temperature never are.  The figures are null
    for a station without finite temperatures.
    """
    known = join_small(readings, station_spreads(readings), [STATION_ID], how="left")
    temperature = F.col(TEMPERATURE)
    far = F.abs(temperature - F.col("station_median")) > F.lit(deviations * _NORMAL_SCALE) * F.col("station_spread")
    suspect = F.col(STATION_ID).isNotNull() & temperature.isNotNull() & (~is_finite(temperature) | F.coalesce(far, F.lit(False)))
    return known.select(*READING_COLUMNS, "station_median", "station_spread", suspect.alias("suspect"))
