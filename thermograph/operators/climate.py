"""Long-term questions about stations: anomalies, records and reporting periods.

Each reduces the readings to one row per station and year first, with a
partial aggregate before the shuffle.  The windows that follow run over that
small table by station, so a group is as long as a station's years, however
many readings a busy station sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions.quality import is_trusted
from thermograph.schema import STATION_ID, TEMPERATURE, TRUSTED_QUALITY, YEAR

# The thirty years whose mean is a station's normal temperature.
NORMAL_PERIOD = (1961, 1990)


def _located(readings: DataFrame) -> DataFrame:
    """Readings with a known station, year and temperature."""
    return readings.dropna(subset=[STATION_ID, YEAR]).where(F.col(TEMPERATURE).isNotNull())


def yearly_anomaly(readings: DataFrame, period: tuple[int, int] = NORMAL_PERIOD,
                   min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Per year: stations and their mean deviation from their own normals.

    A station's value for a year is the mean of its trusted finite
    temperatures, and its normal the mean of its values in ``period``.
    Stations without a value in the period are left out.
    """
    finite = ~F.isnan(TEMPERATURE) & (F.abs(TEMPERATURE) != float("inf"))
    values = (_located(readings).where(is_trusted(min_quality) & finite)
              .groupBy(STATION_ID, YEAR).agg(F.avg(TEMPERATURE).alias("value")))
    normal = F.avg(F.when(F.col(YEAR).between(*period), F.col("value"))).over(Window.partitionBy(STATION_ID))
    return (values.withColumn("normal", normal).where(F.col("normal").isNotNull())
            .groupBy(YEAR)
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.round(F.avg(F.col("value") - F.col("normal")), 8).alias("anomaly"))
            .orderBy(YEAR))


def station_records_by_year(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Per year: stations with earlier years to compare, and how many set a record high or low.

    A record lies strictly above, or below, all of the station's trusted
    temperatures of earlier years.  NaN is no temperature here.
    """
    extremes = (_located(readings).where(is_trusted(min_quality) & ~F.isnan(TEMPERATURE))
                .groupBy(STATION_ID, YEAR)
                .agg(F.max(TEMPERATURE).alias("high"), F.min(TEMPERATURE).alias("low")))
    earlier = Window.partitionBy(STATION_ID).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, -1)
    compared = extremes.select(YEAR, "high", "low", F.max("high").over(earlier).alias("old_high"),
                               F.min("low").over(earlier).alias("old_low"))
    return (compared.groupBy(YEAR)
            .agg(F.count("old_high").alias("stations"),
                 F.count_if(F.col("high") > F.col("old_high")).alias("record_highs"),
                 F.count_if(F.col("low") < F.col("old_low")).alias("record_lows"))
            .orderBy(YEAR))


def station_reporting_periods(readings: DataFrame) -> DataFrame:
    """Per station: its runs of consecutive reporting years, and the silent years before each.

    Years of one run keep the same distance to their rank among the
    station's years.  silent_years is null for a station's first period.
    """
    by_station = Window.partitionBy(STATION_ID)
    years = _located(readings).groupBy(STATION_ID, YEAR).agg(F.count(F.lit(1)).alias("readings"))
    run = F.col(YEAR).cast("long") - F.row_number().over(by_station.orderBy(YEAR))
    periods = (years.withColumn("run", run).groupBy(STATION_ID, "run")
               .agg(F.min(YEAR).alias("first_year"), F.max(YEAR).alias("last_year"),
                    F.sum("readings").alias("readings")))
    before = F.lag("last_year").over(by_station.orderBy("first_year"))
    return periods.select(STATION_ID, "first_year", "last_year", "readings",
                          (F.col("first_year").cast("long") - before - 1).alias("silent_years"))
