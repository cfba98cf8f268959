"""Grouped aggregates over readings.

All of them are single ``groupBy`` aggregations, which Spark runs as a partial
aggregate before the shuffle and a final one after it, so a hot station or a
busy year never sends its raw rows to one task.  Spark's ordering already
matches the rules for temperatures: NaN is above every number and equal to
itself, and -0.0 equals 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.quality import is_trusted
from thermograph.schema import QUALITY, STATION_ID, TEMPERATURE, TRUSTED_QUALITY, YEAR

READING_KEY = [STATION_ID, YEAR, TEMPERATURE, QUALITY]


def quality_gate(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Trusted readings: quality at least ``min_quality``; null fails, NaN passes."""
    return readings.where(is_trusted(min_quality))


def counted(readings: DataFrame) -> DataFrame:
    """Readings that take part in extremes: year and temperature both known."""
    return readings.where(F.col(YEAR).isNotNull() & F.col(TEMPERATURE).isNotNull())


def yearly_mean(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Mean trusted temperature per year, ordered by year (null year first).

    A mean over readings: repeated readings count every time.  A year whose
    trusted readings all lack a temperature gets a null mean.
    """
    return (quality_gate(readings, min_quality)
            .groupBy(YEAR)
            .agg(F.avg(TEMPERATURE).alias("avg_temp"))
            .orderBy(F.asc_nulls_first(YEAR)))


def preview(df: DataFrame, order: Sequence, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``; Spark runs this as a top-n per task."""
    return df.orderBy(*order).limit(n)


def yearly_max_min(readings: DataFrame) -> DataFrame:
    """Highest and lowest temperature per year value, null year included."""
    return readings.groupBy(YEAR).agg(
        F.max(TEMPERATURE).alias("max_temp"), F.min(TEMPERATURE).alias("min_temp"))


def station_peaks(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Each station's highest trusted temperature in each year.

    One row per (year, station_id) among trusted rows; nulls are values of
    their own, and the peak is null when the group has no temperature.
    """
    return (quality_gate(readings, min_quality)
            .groupBy(YEAR, STATION_ID)
            .agg(F.max(TEMPERATURE).alias("peak")))


def max_of_station_peaks(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Per year, the highest of the stations' trusted peaks.

    The maximum of per-station maxima is the maximum over the year's trusted
    readings, so this is one aggregation by year instead of two shuffles.
    """
    return (quality_gate(readings, min_quality)
            .groupBy(YEAR)
            .agg(F.max(TEMPERATURE).alias("max_peak")))


def station_year_stats(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Per (station_id, year): counts, trusted count, mean and extremes."""
    temp = F.col(TEMPERATURE)
    return readings.groupBy(STATION_ID, YEAR).agg(
        F.count(temp).alias("readings"),
        F.count(F.when(is_trusted(min_quality), temp)).alias("trusted_readings"),
        F.avg(temp).alias("avg_temp"),
        F.max(temp).alias("max_temp"),
        F.min(temp).alias("min_temp"),
    )


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per known station: readings, distinct years and the span of years."""
    return (readings.where(F.col(STATION_ID).isNotNull())
            .groupBy(STATION_ID)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct(YEAR).alias("years"),
                 F.min(YEAR).alias("first_year"),
                 F.max(YEAR).alias("last_year")))


def untrusted_share_by_year(readings: DataFrame,
                            min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Per known year: readings passing, failing or lacking the quality gate."""
    q = F.col(QUALITY)
    return (readings.where(F.col(YEAR).isNotNull())
            .groupBy(YEAR)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(is_trusted(min_quality), 1)).alias("trusted"),
                 F.count(F.when(q < F.lit(float(min_quality)), 1)).alias("untrusted"),
                 F.count(F.when(q.isNull(), 1)).alias("no_quality"))
            .withColumn("trusted_share", F.col("trusted") / F.col("readings")))


def threshold_sensitivity(readings: DataFrame,
                          thresholds: Sequence[float] = (0.90, 0.95, 0.99)) -> DataFrame:
    """Yearly trusted mean under several quality thresholds, in one pass.

    Every threshold is a conditional aggregate of the same ``groupBy``; the
    per-threshold columns are then turned into rows.
    """
    temp = F.col(TEMPERATURE)
    aggs = []
    for i, t in enumerate(thresholds):
        passing = is_trusted(t) & temp.isNotNull()
        aggs += [F.count(F.when(passing, 1)).alias(f"n{i}"),
                 F.avg(F.when(passing, temp)).alias(f"a{i}")]
    wide = readings.groupBy(YEAR).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("min_quality"),
                 F.col(f"n{i}").alias("readings"),
                 F.col(f"a{i}").alias("avg_temp"))
        for i, t in enumerate(thresholds)])
    return (wide.select(YEAR, F.inline(rows))
            .where(F.col("readings") > 0)
            .select("min_quality", YEAR, "readings", "avg_temp"))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One copy of each distinct reading (nulls, NaN and -0.0 compare equal)."""
    return readings.select(*READING_KEY).distinct()


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings that occur at least twice, with their number of copies.

    The partial aggregate collapses copies inside each task before the
    shuffle, so even a reading repeated a billion times moves little data.
    """
    return (readings.groupBy(*READING_KEY)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def approx_distinct_stations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per known year (HyperLogLog++)."""
    return (readings.where(F.col(YEAR).isNotNull())
            .groupBy(YEAR)
            .agg(F.approx_count_distinct(STATION_ID, rsd).alias("stations")))
