"""Monthly loads into a lasting readings store, with yearly figures published after each.

Beside its readings, every load stores their counts, sums and extremes per year.
These add up, so the figures of a year come from a few rows per load and old
readings are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions.quality import is_trusted
from thermograph.operators.aggregates import counted
from thermograph.operators.joins import join_small, materialize
from thermograph.schema import READING_COLUMNS, TEMPERATURE, YEAR
from thermograph.sources.lines import parse_lines
from thermograph.sources.load_store import LoadStore
from thermograph.sources.readings import write_readings_table

_SUMS = "readings bigint, trusted bigint, trusted_sum double, max_temp double, min_temp double"
YEARS_SCHEMA = f"source_file string, month date, {YEAR} int, {_SUMS}"
FIGURES_SCHEMA = f"month date, {YEAR} int, added bigint, stored bigint, avg_temp double, max_temp double, min_temp double"
REPLACED_SCHEMA = FIGURES_SCHEMA.replace("added", "removed bigint, added")
_STORED_SCHEMA = f"source_file string, station_id bigint, {TEMPERATURE} double, quality double, {YEAR} int"


def utc_month(time: Column) -> Column:
    """First day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date((F.floor(F.unix_micros(time) / 86_400_000_000)).cast("int")), "month")


def months_of(df: DataFrame, time: str) -> list[dt.date]:
    """Months with rows, oldest first; only that column is read."""
    return sorted(r[0] for r in df.where(F.col(time).isNotNull()).select(utc_month(F.col(time))).distinct().collect())


def split_by_month(df: DataFrame, time: str, path: str) -> DataFrame:
    """``df`` stored in a new folder with a subfolder per month, so that a load reads and parses its own rows only.

    The month is added as the column ``month``.  Rows without a time belong to no month.
    """
    split = df.where(F.col(time).isNotNull()).withColumn("month", utc_month(F.col(time)))
    split.write.partitionBy("month").parquet(path)
    return df.sparkSession.read.schema(split.schema).parquet(path)


def _in_month(time: str, month: dt.date) -> Column:
    """A range on the column itself, by which files and row groups of other months are skipped."""
    def start(day: dt.date) -> Column:
        return F.timestamp_micros(F.lit(int(dt.datetime(day.year, day.month, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000))

    return (F.col(time) >= start(month)) & (F.col(time) < start((month + dt.timedelta(days=31)).replace(day=1)))


def _parsed(lines: DataFrame) -> DataFrame:
    """Readings of the lines that count, with their file."""
    # As generated rows they are parsed once; a filter on plain columns would parse every line again for each use of a field.
    row = F.struct(F.col("file_name").alias("source_file"), *READING_COLUMNS)
    return counted(parse_lines(lines).select(F.inline(F.array(row))))


def _store_readings(store: LoadStore, readings: DataFrame, month: dt.date, folder: str) -> None:
    """Write a load's readings by year, and their sums per file and year."""
    write_readings_table(readings, store.table("readings", folder), extra_columns=["source_file"])
    stored = store.read("readings", _STORED_SCHEMA, [folder])
    temp, trusted = F.col(TEMPERATURE), is_trusted()
    stored.groupBy("source_file", F.lit(month).alias("month"), YEAR).agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(trusted, temp)).alias("trusted"),
        F.sum(F.when(trusted, temp)).alias("trusted_sum"), F.max(temp).alias("max_temp"), F.min(temp).alias("min_temp"),
    ).write.parquet(store.table("years", folder))


def _figures(rows: DataFrame, month: dt.date, *counts: Column) -> DataFrame:
    """Figures of the years with a change, from sums with the flags ``now`` (in the store after the load), ``gone`` and ``new``."""
    def of_stored(name: str) -> Column:
        return F.when(F.col("now"), F.col(name))

    trusted = F.sum(of_stored("trusted"))
    return (rows.groupBy(F.lit(month).alias("month"), YEAR)
            .agg(*counts, F.coalesce(F.sum(of_stored("readings")), F.lit(0)).alias("stored"),
                 F.when(trusted > 0, F.sum(of_stored("trusted_sum")) / trusted).alias("avg_temp"),
                 F.max(of_stored("max_temp")).alias("max_temp"), F.min(of_stored("min_temp")).alias("min_temp"),
                 F.max(F.col("new") | F.col("gone")).alias("changed"))
            .where("changed").drop("changed"))


def _count(flag: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col(flag), F.col("readings"))), F.lit(0))


def load_month(store: LoadStore, lines: DataFrame, month: dt.date) -> bool:
    """Add the readings of the lines received in a month to the store, and publish the figures of their years.

    Lines without a readable year or temperature add nothing.  Returns False,
    and changes nothing, if the month was loaded before.
    """
    load, finished = f"{month:%Y-%m}", store.finished()
    if load in finished:
        return False
    folder = store.new_folder(load)
    _store_readings(store, _parsed(lines.where(_in_month("received_at", month))), month, folder)
    years = store.read("years", YEARS_SCHEMA, [*finished.values(), folder])
    flagged = years.select("*", F.lit(True).alias("now"), F.lit(False).alias("gone"), (F.col("month") == F.lit(month)).alias("new")).drop("month")
    _figures(flagged, month, _count("new").alias("added")).write.parquet(store.table("figures", folder))
    store.record(load, folder)
    return True


def file_loads(documents: DataFrame) -> DataFrame:
    """(month, source_file, load_run): the last load of every file in every month, by the time of a load's first document."""
    loads = documents.groupBy("source_file", "load_run").agg(utc_month(F.min("loaded_at")).alias("month"))
    return materialize(loads.groupBy("month", "source_file").agg(F.max("load_run").alias("load_run")))


def replace_month(store: LoadStore, documents: DataFrame, loads: DataFrame, month: dt.date) -> bool:
    """Let a month's last load of every file take the place of what the store holds of that file.

    ``loads`` comes from ``file_loads``.  Files without a load in the month stay as
    they are.  The figures of all years that lose or gain readings are published.
    Returns False, and changes nothing, if the month was loaded before.
    """
    load, finished = f"{month:%Y-%m}", store.finished()
    if load in finished:
        return False
    folder = store.new_folder(load)
    chosen = loads.where(F.col("month") == F.lit(month)).select("source_file", "load_run")
    _store_readings(store, join_small(documents, chosen, ["source_file", "load_run"], how="left_semi"), month, folder)
    earlier = store.read("years", YEARS_SCHEMA, list(finished.values()))
    last = earlier.groupBy("source_file").agg(F.max("month").alias("month"))
    before = join_small(earlier, last, ["source_file", "month"], how="left_semi").select("*", F.lit(False).alias("new"))
    gone = join_small(before, chosen.select("source_file", F.lit(True).alias("again")), ["source_file"], how="left")
    rows = (gone.select("*", F.coalesce("again", F.lit(False)).alias("gone")).drop("again")
            .unionByName(store.read("years", YEARS_SCHEMA, [folder]).select("*", F.lit(True).alias("new"), F.lit(False).alias("gone"))))
    counts = [_count("gone").alias("removed"), _count("new").alias("added")]
    _figures(rows.withColumn("now", ~F.col("gone")).drop("month"), month, *counts).write.parquet(store.table("figures", folder))
    store.record(load, folder)
    return True


def current_readings(store: LoadStore) -> DataFrame:
    """Readings in the store: source_file and the four reading columns, of each file's last load.

    Only for a store that is filled by ``replace_month``; with ``load_month`` all readings count.
    """
    loads = store.read("years", YEARS_SCHEMA).groupBy("source_file").agg(F.max("month").alias("month"))
    parts = [store.read("readings", _STORED_SCHEMA, [folder]).withColumn("month", F.lit(f"{load}-01").cast("date"))
             for load, folder in store.finished().items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return join_small(rows, loads, ["source_file", "month"], how="left_semi").select("source_file", *READING_COLUMNS)
