"""Sorted listings of readings and station lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.schema import QUALITY, STATION_ID, TEMPERATURE, YEAR


def readings_sorted(readings: DataFrame) -> DataFrame:
    """All readings by year, then temperature, ascending; nulls first, NaN last.

    Spark sorts globally by range-partitioning on sampled bounds.  Readings
    equal in year and temperature may come in any order, so further keys are
    added to split a hot (year, temperature) pair, such as a saturated
    sensor value, over several partitions instead of one; the last key is a
    row position, which splits even identical readings.
    """
    return (readings
            .withColumn("__pos", F.monotonically_increasing_id())
            .orderBy(F.asc_nulls_first(YEAR), F.asc_nulls_first(TEMPERATURE),
                     F.asc_nulls_first(STATION_ID), F.asc_nulls_first(QUALITY), "__pos")
            .drop("__pos"))


def sort_by_year_station(stations: DataFrame) -> DataFrame:
    """A station list in year order, then station order with null first."""
    return stations.orderBy(F.asc_nulls_first(YEAR), F.asc_nulls_first(STATION_ID))
