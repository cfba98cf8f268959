"""Rows and stations at each year's highest or lowest temperature.

A station reached its year's maximum exactly when its own yearly maximum
equals the year's maximum.  So the station questions never join raw readings
back to a yearly table: readings are first reduced to one row per
(year, station) with a partial aggregate, the yearly extreme is taken from
that reduced table, and the two are joined.  The yearly side has one row per
year, and adaptive execution turns the join into a broadcast once it has
measured it.  Only the questions that must return raw rows (every reading at
the maximum, or every reading annotated with its year's winner) join the raw
table, and they broadcast the yearly table only after counting it.

Temperatures follow Spark's ordering: NaN above every number and equal to
itself, -0.0 equal to 0.0.  Null temperatures never win, and rows without a
year are left out unless an operator says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions.quality import is_trusted
from thermograph.operators.aggregates import counted, quality_gate
from thermograph.operators import rollup
from thermograph.operators.joins import join_small, materialize
from thermograph.schema import QUALITY, STATION_ID, TEMPERATURE, TRUSTED_QUALITY, YEAR


def _extreme(largest: bool):
    return F.max if largest else F.min


def members_at_extreme(df: DataFrame, value: str = TEMPERATURE,
                       group: Sequence[str] = (YEAR,),
                       members: Sequence[str] = (STATION_ID,),
                       largest: bool = True, value_alias: str | None = None) -> DataFrame:
    """Distinct (group, members) whose ``value`` equals the group's extreme.

    Rows with a null group key or value are ignored; a null member is a member
    of its own.  The output carries the extreme under ``value_alias``.
    """
    group, members = list(group), list(members)
    agg = _extreme(largest)
    kept = df.where(F.col(value).isNotNull())
    for g in group:
        kept = kept.where(F.col(g).isNotNull())
    per_member = kept.groupBy(*group, *members).agg(agg(value).alias("__member_value"))
    per_group = per_member.groupBy(*group).agg(agg("__member_value").alias("__group_value"))
    return (per_member.join(per_group, group)
            .where(F.col("__member_value") == F.col("__group_value"))
            .select(*group, *members, F.col("__group_value").alias(value_alias or value)))


def hottest_stations(readings: DataFrame) -> DataFrame:
    """Every station at its year's highest temperature, once per year."""
    return rollup.stations_at_extreme(rollup.station_year_rollup(readings), "max_temp")


def coldest_stations(readings: DataFrame) -> DataFrame:
    """Every station at its year's lowest temperature, once per year."""
    return rollup.stations_at_extreme(rollup.station_year_rollup(readings), "min_temp",
                                      largest=False)


def extreme_stations_both(readings: DataFrame) -> DataFrame:
    """Stations at the year's maximum and minimum in one list tagged by side.

    One (year, station) table carries both extremes, so the yearly side and
    the station side read the same rollup columns: Spark computes the
    rollup's shuffle once and reuses it, and the readings are scanned once.
    """
    per_station = (rollup.station_year_rollup(readings)
                   .where(F.col(YEAR).isNotNull() & (F.col("temps") > 0))
                   .select(YEAR, STATION_ID, "max_temp", "min_temp"))
    yearly = per_station.groupBy(YEAR).agg(F.max("max_temp").alias("__max"),
                                           F.min("min_temp").alias("__min"))
    sides = F.array(
        F.when(F.col("max_temp") == F.col("__max"),
               F.struct(F.lit("max").alias("side"), F.col("__max").alias(TEMPERATURE))),
        F.when(F.col("min_temp") == F.col("__min"),
               F.struct(F.lit("min").alias("side"), F.col("__min").alias(TEMPERATURE))))
    return (per_station.join(yearly, YEAR)
            .select(YEAR, STATION_ID, F.explode(sides).alias("__s"))
            .where(F.col("__s").isNotNull())
            .select(F.col("__s.side").alias("side"), YEAR, STATION_ID,
                    F.col(f"__s.{TEMPERATURE}").alias(TEMPERATURE)))


def hottest_trusted_readings(readings: DataFrame,
                             min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Trusted readings at the year's trusted maximum, once per station and quality."""
    return members_at_extreme(quality_gate(readings, min_quality),
                              members=(STATION_ID, QUALITY)).select(
        YEAR, STATION_ID, TEMPERATURE, QUALITY)


def hottest_trusted_stations(readings: DataFrame,
                             min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Stations with a trusted reading at the year's trusted maximum."""
    return rollup.stations_at_extreme(rollup.station_year_rollup(readings, min_quality),
                                      "trusted_max")


def top_station_peaks(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Stations whose trusted yearly peak is the highest peak of their year.

    Peaks are one row per (year, station), so no deduplication is needed.
    """
    return rollup.stations_at_extreme(rollup.station_year_rollup(readings, min_quality),
                                      "trusted_max", value_alias="max_temp")


def top_k_station_peaks(readings: DataFrame, k: int = 10,
                        min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Per year, the ``k`` stations with the highest trusted peaks, ties kept.

    ``rank() <= k`` lets Spark cut every task's input to its own top ``k``
    per year before the shuffle, so a year's window sees few rows.
    """
    peaks = (rollup.station_year_rollup(readings, min_quality)
             .where(F.col(YEAR).isNotNull() & F.col("trusted_max").isNotNull())
             .select(YEAR, STATION_ID, F.col("trusted_max").alias("peak")))
    w = Window.partitionBy(YEAR).orderBy(F.desc("peak"))
    return (peaks.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select(YEAR, STATION_ID, "peak", F.col("rank").cast("int").alias("rank")))


def yearly_extremes(readings: DataFrame, station: str = STATION_ID) -> DataFrame:
    """One hottest and one coldest station per year, ties to the smallest id.

    Works for numeric and text ids alike (text compares by code points).
    Rows are ordered by year.
    """
    return rollup.yearly_extremes_from_rollup(
        rollup.station_year_rollup(counted(readings), station=station), station)


def yearly_summary(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """One row per year: counts, trusted mean, extremes with first stations, trusted max.

    Rows without a year or temperature are left out.  Everything comes from
    one reduction of the readings to (year, station) partial sums and
    extremes; the trusted mean is the sum of the partial sums over the sum
    of the partial counts, which keeps IEEE behaviour.  The rollup is stored
    once in the checkpoint folder because its yearly totals and its
    per-station extremes are read by different branches; the readings are
    scanned once.
    """
    return rollup.yearly_summary_from_rollup(
        materialize(rollup.station_year_rollup(counted(readings), min_quality)))


def readings_at_yearly_max(readings: DataFrame) -> DataFrame:
    """Every reading equal to its year's maximum, all columns, repeats kept.

    The yearly maxima are computed, stored and counted first; they are then
    broadcast and the readings are filtered by a semi join without being
    shuffled.
    """
    kept = counted(readings)
    yearly = kept.groupBy(YEAR).agg(F.max(TEMPERATURE).alias(TEMPERATURE))
    return join_small(kept, yearly, [YEAR, TEMPERATURE], how="left_semi")


def _year_winner(readings: DataFrame, largest: bool, station_alias: str,
                 temp_alias: str) -> DataFrame:
    """Per year value (null year included): the winning temperature and station."""
    agg = _extreme(largest)
    kept = readings.where(F.col(TEMPERATURE).isNotNull())
    per_member = kept.groupBy(YEAR, STATION_ID).agg(agg(TEMPERATURE).alias("__v"))
    per_year = per_member.groupBy(F.col(YEAR).alias("__year")).agg(
        agg("__v").alias(temp_alias))
    return (per_member.join(per_year, F.col(YEAR).eqNullSafe(F.col("__year")))
            .where(F.col("__v") == F.col(temp_alias))
            .groupBy(YEAR, temp_alias)
            .agg(F.min(STATION_ID).alias(station_alias))
            .select(YEAR, station_alias, temp_alias))


def annotate_with_winner(readings: DataFrame, largest: bool = True) -> DataFrame:
    """Every reading plus its year's hottest (or coldest) station and temperature.

    A null year is a year of its own; a year without temperatures gets nulls.
    The per-year winners are counted and broadcast, so the readings keep
    their partitioning and are never sorted or shuffled.
    """
    prefix = "hottest" if largest else "coldest"
    station_alias, temp_alias = f"{prefix}_station_id", f"{prefix}_temp"
    winners = _year_winner(readings, largest, station_alias, temp_alias)
    return join_small(readings, winners, [YEAR], how="left", null_safe=True).select(
        STATION_ID, YEAR, TEMPERATURE, QUALITY, station_alias, temp_alias)


def annotate_hottest(readings: DataFrame) -> DataFrame:
    """Every reading plus its year's hottest station and temperature."""
    return annotate_with_winner(readings, largest=True)


def annotate_coldest(readings: DataFrame) -> DataFrame:
    """Every reading plus its year's coldest station and temperature."""
    return annotate_with_winner(readings, largest=False)


def untrusted_maximum_years(readings: DataFrame,
                            min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Years whose maximum comes only from untrusted readings."""
    temp = F.col(TEMPERATURE)
    return (counted(readings).groupBy(YEAR)
            .agg(F.max(temp).alias("max_temp"),
                 F.max(F.when(is_trusted(min_quality), temp)).alias("trusted_max_temp"))
            .where(F.col("trusted_max_temp").isNull()
                   | (F.col("trusted_max_temp") < F.col("max_temp"))))


def station_hottest_year_counts(readings: DataFrame) -> DataFrame:
    """Per station: how many years it held the year's maximum, first and last."""
    known = counted(readings).where(F.col(STATION_ID).isNotNull())
    return (members_at_extreme(known)
            .groupBy(STATION_ID)
            .agg(F.count(F.lit(1)).alias("years"),
                 F.min(YEAR).alias("first_year"),
                 F.max(YEAR).alias("last_year")))


def trusted_variant_check(readings: DataFrame,
                          min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Compare the two readings of the trusted-hottest question per year.

    ``reading_rows`` counts distinct (station, quality) rows at the trusted
    maximum, ``at_max_stations`` the stations among them, ``peak_stations``
    the stations whose trusted peak is the year's highest, and ``same`` says
    whether the two station sets are equal (a null station is one station).

    Both readings start from one reduction of the trusted readings to
    (year, station, quality) maxima, so the readings are scanned once; from
    there one side compares rows with the yearly maximum and the other
    compares per-station peaks with the highest peak.
    """
    trusted = counted(quality_gate(readings, min_quality))
    per_row = trusted.groupBy(YEAR, STATION_ID, QUALITY).agg(F.max(TEMPERATURE).alias("__v"))
    rows = members_at_extreme(per_row, value="__v", members=(STATION_ID, QUALITY))
    at_max = rows.select(YEAR, STATION_ID).distinct()
    peaks = per_row.groupBy(YEAR, STATION_ID).agg(F.max("__v").alias("__peak"))
    best = peaks.groupBy(YEAR).agg(F.max("__peak").alias("__best"))
    top = (peaks.join(best, YEAR).where(F.col("__peak") == F.col("__best"))
           .select(YEAR, STATION_ID))
    a, p = at_max.alias("a"), top.alias("p")
    compared = a.join(
        p, (F.col("a.year") == F.col("p.year"))
        & F.col(f"a.{STATION_ID}").eqNullSafe(F.col(f"p.{STATION_ID}")), "full_outer")
    per_year_sets = compared.groupBy(F.coalesce("a.year", "p.year").alias(YEAR)).agg(
        F.count(F.col("a.year")).alias("at_max_stations"),
        F.count(F.col("p.year")).alias("peak_stations"),
        F.count(F.when(F.col("a.year").isNull() | F.col("p.year").isNull(), 1)).alias("__diff"))
    reading_rows = rows.groupBy(YEAR).agg(F.count(F.lit(1)).alias("reading_rows"))
    return (reading_rows.join(per_year_sets, YEAR, "full_outer")
            .select(YEAR,
                    F.coalesce("reading_rows", F.lit(0)).alias("reading_rows"),
                    F.coalesce("at_max_stations", F.lit(0)).alias("at_max_stations"),
                    F.coalesce("peak_stations", F.lit(0)).alias("peak_stations"),
                    (F.coalesce("__diff", F.lit(0)) == 0).alias("same")))
