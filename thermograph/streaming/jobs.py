"""Streaming jobs over uploaded lines, and runs of them that drain a folder.

Each job reads the landing folder as a file stream, keeps its progress and
state in a checkpoint folder, and writes exactly once: the ingest job through
Spark's file sink (whose commit log ignores files of unfinished batches),
the aggregations through ``UpsertLog``.  Stopping a job at any point and
starting it again with the same folders resumes where it stopped, without
losing or double counting a line.

Late files for old years simply update those years' groups in the state
store; the aggregations are keyed by year, not by arrival time, so nothing
is dropped as late.  The daily arrival counts keep one small row per uploaded
file, so lines of an old day count whenever they land; only the report of
closed days has a watermark, past which a day is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.functions.quality import is_trusted
from thermograph.operators.extremes import members_at_extreme
from thermograph.schema import (
    LINES_TABLE,
    QUALITY,
    STATION_ID,
    TEMPERATURE,
    TRUSTED_QUALITY,
    YEAR,
)
from thermograph.session import new_run_dir
from thermograph.streaming.silences import SilenceWatch, silences_stream
from thermograph.streaming.sinks import UpsertLog
from thermograph.streaming.sources import flagged_lines, line_stream, run_until_drained, utc_day

INGESTED_SCHEMA = (f"file_name string, line_no int, received_at timestamp, {STATION_ID} bigint, "
                   f"{TEMPERATURE} double, {QUALITY} double, {YEAR} int")
INGESTED_COLUMNS = ["file_name", "line_no", "received_at", STATION_ID, YEAR, TEMPERATURE,
                    QUALITY]

YEARLY_MEAN_SCHEMA = T.StructType([T.StructField(YEAR, T.IntegerType()),
                                   T.StructField("avg_temp", T.DoubleType())])
YEARLY_EXTREMES_SCHEMA = T.StructType([T.StructField(YEAR, T.IntegerType()),
                                       T.StructField("readings", T.LongType()),
                                       T.StructField("max_temp", T.DoubleType()),
                                       T.StructField("min_temp", T.DoubleType())])
STATION_PEAKS_SCHEMA = T.StructType([T.StructField(YEAR, T.IntegerType()),
                                     T.StructField(STATION_ID, T.LongType()),
                                     T.StructField("peak", T.DoubleType())])
DAILY_FILES_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                   T.StructField("file_name", T.StringType()),
                                   T.StructField("lines", T.LongType()),
                                   T.StructField("blank_lines", T.LongType()),
                                   T.StructField("readings", T.LongType())])


def _usable_rows(lines: DataFrame) -> DataFrame:
    return flagged_lines(lines).where(~F.col("blank"))


def ingest_stream(lines: DataFrame, table_path: str, checkpoint_path: str):
    """Writer that appends parsed non-blank lines to a year-partitioned table."""
    parsed = _usable_rows(lines).select(*INGESTED_COLUMNS)
    return (parsed.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_path)
            .option("path", table_path)
            .partitionBy(YEAR)
            .outputMode("append"))


def yearly_mean_stream(lines: DataFrame, log: UpsertLog, checkpoint_path: str,
                       min_quality: float = TRUSTED_QUALITY):
    """Writer keeping the yearly trusted mean current."""
    trusted = _usable_rows(lines).where(
        is_trusted(min_quality) & F.col(YEAR).isNotNull() & F.col(TEMPERATURE).isNotNull())
    means = trusted.groupBy(YEAR).agg(F.avg(TEMPERATURE).alias("avg_temp"))
    return (means.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(log.write_batch))


def yearly_extremes_stream(lines: DataFrame, log: UpsertLog, checkpoint_path: str):
    """Writer keeping each year's reading count and extremes current."""
    kept = _usable_rows(lines).where(F.col(YEAR).isNotNull() & F.col(TEMPERATURE).isNotNull())
    stats = kept.groupBy(YEAR).agg(F.count(F.lit(1)).alias("readings"),
                                   F.max(TEMPERATURE).alias("max_temp"),
                                   F.min(TEMPERATURE).alias("min_temp"))
    return (stats.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(log.write_batch))


def station_peaks_stream(lines: DataFrame, log: UpsertLog, checkpoint_path: str):
    """Writer keeping every station's yearly peak current.

    The stations at a year's maximum are those whose peak equals the year's
    highest peak, so a later, higher reading drops the earlier stations from
    the list as soon as the peaks are read (``hottest_from_peaks``).
    """
    kept = _usable_rows(lines).where(F.col(YEAR).isNotNull() & F.col(TEMPERATURE).isNotNull())
    peaks = kept.groupBy(YEAR, STATION_ID).agg(F.max(TEMPERATURE).alias("peak"))
    return (peaks.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(log.write_batch))


def hottest_from_peaks(peaks: DataFrame) -> DataFrame:
    """Stations at each year's highest temperature, from current station peaks."""
    return members_at_extreme(peaks, value="peak", value_alias=TEMPERATURE)


def daily_arrivals_stream(lines: DataFrame, log: UpsertLog, checkpoint_path: str):
    """Writer counting lines per UTC arrival day and file.

    No day is ever closed: lines of an old day that land late are counted.
    The state is one row of counts per uploaded file.
    """
    per_file = flagged_lines(lines).groupBy(utc_day().alias("day"), "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("usable"), 1)).alias("readings"))
    return (per_file.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(log.write_batch))


def closed_days_stream(lines: DataFrame, table_path: str, checkpoint_path: str,
                       lateness: str = "1 day"):
    """Writer appending each UTC arrival day's counts once the day is complete.

    Two chained event-time aggregations: lines per (day, file), then files
    and lines per day.  In append mode a day is written exactly once, when
    the watermark (latest arrival minus ``lateness``) has passed its end, and
    its state is then dropped; the file sink's commit log keeps the output
    exactly once across restarts.  The newest day stays open until later
    uploads arrive; ``daily_arrivals_stream`` keeps open days current too.
    """
    flagged = flagged_lines(lines).withWatermark("received_at", lateness)
    per_file = flagged.groupBy(F.window("received_at", "1 day").alias("__day"), "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("usable"), 1)).alias("readings"))
    per_day = per_file.groupBy(F.window(F.window_time("__day"), "1 day").alias("__d")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
        F.sum("blank_lines").alias("blank_lines"), F.sum("readings").alias("readings"))
    shaped = per_day.select(utc_day(F.col("__d.start")).alias("day"), "files", "lines",
                            "blank_lines", "readings")
    return (shaped.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_path)
            .option("path", table_path))


def daily_totals(per_file: DataFrame) -> DataFrame:
    """Per day: distinct files, lines, blank lines and usable readings."""
    return per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("blank_lines").alias("blank_lines"),
        F.sum("readings").alias("readings"))


# Runs over a data folder: stream its uploaded lines until drained, then
# return the final state of the output.

def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded lines, stored as one file or as a folder of part files."""
    return line_stream(spark, f"{data_dir}/{LINES_TABLE}*.parquet", "*.parquet")


def _run_aggregate(spark: SparkSession, data_dir: str, name: str, make_writer, keys):
    run = new_run_dir(spark, name)
    log = UpsertLog(f"{run}/log", keys)
    run_until_drained(make_writer(_lines_stream(spark, data_dir), log, f"{run}/checkpoint"))
    return log


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded lines as a stream; the table it wrote."""
    run = new_run_dir(spark, "stream_ingest")
    run_until_drained(ingest_stream(_lines_stream(spark, data_dir), f"{run}/readings",
                                    f"{run}/checkpoint"))
    return read_ingested(spark, f"{run}/readings")


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The streamed readings table with its standard columns and types."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).select(*INGESTED_COLUMNS)


def stream_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trusted mean kept current while lines stream in; the final state."""
    log = _run_aggregate(spark, data_dir, "stream_yearly_mean", yearly_mean_stream, [YEAR])
    return log.current(spark, YEARLY_MEAN_SCHEMA)


def stream_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly reading count and extremes kept current; the final state."""
    log = _run_aggregate(spark, data_dir, "stream_yearly_extremes", yearly_extremes_stream,
                         [YEAR])
    return log.current(spark, YEARLY_EXTREMES_SCHEMA)


def stream_hottest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations at each year's highest temperature, kept current; the final state."""
    log = _run_aggregate(spark, data_dir, "stream_station_peaks", station_peaks_stream,
                         [YEAR, STATION_ID])
    return hottest_from_peaks(log.current(spark, STATION_PEAKS_SCHEMA))


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines, blank lines and usable readings per UTC arrival day."""
    log = _run_aggregate(spark, data_dir, "stream_daily_arrivals", daily_arrivals_stream,
                         ["day", "file_name"])
    return daily_totals(log.current(spark, DAILY_FILES_SCHEMA))


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that sent no temperature for 30 days while uploads went on, and their return."""
    run = new_run_dir(spark, "stream_silent_stations")
    watch = SilenceWatch(f"{run}/watch")
    run_until_drained(silences_stream(_lines_stream(spark, data_dir), watch, f"{run}/checkpoint"))
    return watch.current(spark)
