"""The (year, station) rollup and the reports derived from it.

Most yearly questions need only per-station summaries: a station reached
its year's maximum exactly when its own maximum equals the year's, the
yearly mean is the sum of per-station sums over the sum of per-station
counts, and the first station at an extreme is the smallest station whose
own extreme equals it.  ``station_year_rollup`` reduces the readings to one
row per (year, station) with a partial aggregate before the shuffle, so a
hot station or a busy year never moves its raw rows.

Used for one report, Catalyst keeps only the rollup columns that report
reads.  Stored once (``thermograph.plans.full_run``), it feeds every report
below without another scan of the readings.

Temperatures follow Spark's ordering (NaN above every number, -0.0 equal to
0.0), and sums keep IEEE behaviour: NaN, or opposite infinities, give NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.quality import is_trusted
from thermograph.schema import STATION_ID, TEMPERATURE, TRUSTED_QUALITY, YEAR

ROLLUP_COLUMNS = ["rows", "temps", "trusted_rows", "trusted_temps", "trusted_sum",
                  "max_temp", "min_temp", "trusted_max"]


def station_year_rollup(readings: DataFrame, min_quality: float = TRUSTED_QUALITY,
                        station: str = STATION_ID) -> DataFrame:
    """One row per (year, station) of all readings, nulls being values of their own.

    ``rows`` counts readings, ``temps`` those with a temperature; the
    ``trusted_*`` columns do the same over readings passing the gate;
    ``max_temp``/``min_temp`` and ``trusted_max`` are the extremes.
    """
    temp = F.col(TEMPERATURE)
    trusted = is_trusted(min_quality)
    return readings.groupBy(YEAR, station).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(temp).alias("temps"),
        F.count(F.when(trusted, 1)).alias("trusted_rows"),
        F.count(F.when(trusted, temp)).alias("trusted_temps"),
        F.sum(F.when(trusted, temp)).alias("trusted_sum"),
        F.max(temp).alias("max_temp"),
        F.min(temp).alias("min_temp"),
        F.max(F.when(trusted, temp)).alias("trusted_max"))


def merge_rollups(*rollups: DataFrame, station: str = STATION_ID) -> DataFrame:
    """The rollup of the union of the readings behind several rollups.

    Counts and sums add, extremes take the extreme, so new uploads update a
    stored rollup by merging the rollup of the new readings into it, without
    reading the old readings again.  The merge is an aggregate over
    (year, station) rows, so its shuffle is as small as the rollups.
    """
    union = rollups[0]
    for more in rollups[1:]:
        union = union.unionByName(more)
    return union.groupBy(YEAR, station).agg(
        F.sum("rows").alias("rows"),
        F.sum("temps").alias("temps"),
        F.sum("trusted_rows").alias("trusted_rows"),
        F.sum("trusted_temps").alias("trusted_temps"),
        F.sum("trusted_sum").alias("trusted_sum"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("trusted_max").alias("trusted_max"))


def _mean(total: str, count: str) -> F.Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def yearly_mean_from_rollup(rollup: DataFrame) -> DataFrame:
    """Mean trusted temperature per year with trusted readings, null year first."""
    return (rollup.where(F.col("trusted_rows") > 0)
            .groupBy(YEAR)
            .agg(F.sum("trusted_sum").alias("__sum"), F.sum("trusted_temps").alias("__n"))
            .select(YEAR, _mean("__sum", "__n").alias("avg_temp"))
            .orderBy(F.asc_nulls_first(YEAR)))


def stations_at_extreme(rollup: DataFrame, value: str = "max_temp", largest: bool = True,
                        value_alias: str = TEMPERATURE, station: str = STATION_ID) -> DataFrame:
    """Distinct (year, station) whose own ``value`` equals the year's extreme of it.

    The yearly side has one row per year; adaptive execution measures it and
    broadcasts it, and the rollup's shuffle is reused by both sides.
    """
    agg = F.max if largest else F.min
    members = rollup.where(F.col(YEAR).isNotNull() & F.col(value).isNotNull()).select(
        YEAR, station, F.col(value).alias("__v"))
    yearly = members.groupBy(YEAR).agg(agg("__v").alias("__best"))
    return (members.join(yearly, YEAR)
            .where(F.col("__v") == F.col("__best"))
            .select(YEAR, station, F.col("__best").alias(value_alias)))


def _first_station(condition: F.Column, station: str) -> F.Column:
    """Smallest non-null station among rows meeting ``condition``."""
    return F.min(F.when(condition, F.col(station)))


def yearly_extremes_from_rollup(rollup: DataFrame, station: str = STATION_ID) -> DataFrame:
    """Per year: extremes over all readings and the smallest station at each."""
    kept = rollup.where(F.col(YEAR).isNotNull() & (F.col("temps") > 0))
    yearly = kept.groupBy(YEAR).agg(F.max("max_temp").alias("__max"),
                                    F.min("min_temp").alias("__min"))
    return (kept.join(yearly, YEAR)
            .groupBy(YEAR, "__max", "__min")
            .agg(_first_station(F.col("max_temp") == F.col("__max"), station).alias("max_station_id"),
                 _first_station(F.col("min_temp") == F.col("__min"), station).alias("min_station_id"))
            .select(YEAR, "max_station_id", F.col("__max").alias("max_temp"),
                    "min_station_id", F.col("__min").alias("min_temp"))
            .orderBy(YEAR))


def yearly_summary_from_rollup(rollup: DataFrame) -> DataFrame:
    """Per year: counts, trusted mean, extremes with first stations, trusted max."""
    kept = rollup.where(F.col(YEAR).isNotNull() & (F.col("temps") > 0))
    yearly = kept.groupBy(YEAR).agg(
        F.sum("temps").alias("readings"),
        F.sum("trusted_temps").alias("trusted_readings"),
        F.sum("trusted_sum").alias("__sum"),
        F.max("max_temp").alias("__max"),
        F.min("min_temp").alias("__min"),
        F.max("trusted_max").alias("trusted_max_temp"))
    keys = [YEAR, "readings", "trusted_readings", "__sum", "__max", "__min", "trusted_max_temp"]
    return (kept.join(yearly, YEAR)
            .groupBy(*keys)
            .agg(_first_station(F.col("max_temp") == F.col("__max"), STATION_ID)
                 .alias("max_station_id"),
                 _first_station(F.col("min_temp") == F.col("__min"), STATION_ID)
                 .alias("min_station_id"))
            .select(YEAR, "readings", "trusted_readings",
                    _mean("__sum", "trusted_readings").alias("avg_temp"),
                    F.col("__max").alias("max_temp"), "max_station_id",
                    F.col("__min").alias("min_temp"), "min_station_id", "trusted_max_temp")
            .orderBy(YEAR))
