"""Point lookups: which stations measured a given temperature in a given year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.operators.aggregates import quality_gate
from thermograph.schema import STATION_ID, TEMPERATURE, TRUSTED_QUALITY, YEAR


def station_lookup(readings: DataFrame, year: int, temperature: float) -> DataFrame:
    """Station of every reading with this year and exact temperature, repeats kept.

    Both conditions are plain comparisons with literals, so they reach the
    Parquet scan as pushed filters and a stored table partitioned by year
    reads one partition.
    """
    return (readings
            .where((F.col(YEAR) == F.lit(int(year)))
                   & (F.col(TEMPERATURE) == F.lit(float(temperature))))
            .select(STATION_ID))


def trusted_station_lookup(readings: DataFrame, year: int, temperature: float,
                           min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """The lookup over trusted readings only."""
    return station_lookup(quality_gate(readings, min_quality), year, temperature)
