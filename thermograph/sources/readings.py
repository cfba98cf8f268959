"""The typed readings table: load, store partitioned by year, scan, export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermograph.schema import READING_COLUMNS, READINGS_SCHEMA, YEAR


def conform(df: DataFrame) -> DataFrame:
    """The four reading columns in their standard order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in READINGS_SCHEMA.fields])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings from a Parquet table."""
    return conform(spark.read.parquet(path))


def write_readings_table(df: DataFrame, path: str, mode: str = "append",
                         extra_columns: Iterable[str] = ()) -> int:
    """Store readings as Parquet partitioned by year and return the rows written.

    A null year lands in a partition of its own.  ``append`` (the default)
    adds to what is stored; ``overwrite`` replaces all of it, years without
    new rows included; ``errorifexists`` writes only a new table.  The row count is
    observed while writing, so the data is not read twice.

    Rows are rebalanced by year first, so each task writes files for one
    or a few years instead of one file per year per task.  Adaptive
    execution splits a busy year over several tasks and merges quiet ones,
    with no sampling pass over the input.
    """
    if mode not in ("append", "overwrite", "errorifexists"):
        raise ValueError(f"unsupported mode {mode!r}")
    observation = Observation("rows_written")
    columns = [*extra_columns, *[c for c in READING_COLUMNS]]
    (df.select(*columns)
     .hint("rebalance", YEAR)
     .observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(YEAR).parquet(path))
    return int(observation.get["rows"])


def rows_per_year(df: DataFrame) -> DataFrame:
    """Rows per year value (null year included): the write report."""
    return df.groupBy(YEAR).agg(F.count(F.lit(1)).alias("rows"))


def scan_readings_table(spark: SparkSession, path: str,
                        years: Iterable[int] | None = None) -> DataFrame:
    """Read a year-partitioned readings table back in the standard column order.

    With ``years`` only those partitions are listed and read.  The schema is
    given, so the partition column keeps its integer type and a null year
    comes back null.
    """
    df = spark.read.schema(READINGS_SCHEMA).parquet(path)
    if years is not None:
        df = df.where(F.col(YEAR).isin([int(y) for y in years]))
    return conform(df)


def json_records(readings: DataFrame) -> DataFrame:
    """Each reading as the text of a JSON object, null fields kept.

    NaN and infinities are written as the strings "NaN", "Infinity" and
    "-Infinity".
    """
    return readings.select(
        F.to_json(F.struct(*READING_COLUMNS), {"ignoreNullFields": "false"}).alias("record"))


def export_records(readings: DataFrame, path: str) -> None:
    """Write one JSON record per reading, as lines of gzipped text files in ``path``."""
    json_records(readings).write.mode("errorifexists").text(path, compression="gzip")
