"""The stream of uploaded lines and the helpers every streaming job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermograph.functions.parsing import is_blank, line_fields
from thermograph.schema import LINES_SCHEMA, QUALITY, STATION_ID, TEMPERATURE, YEAR
from thermograph.sources.lines import with_reading_columns

MICROS_PER_DAY = 86_400_000_000


def line_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None,
                recursive: bool = False) -> DataFrame:
    """Uploaded lines as a stream: Parquet files appearing in ``source_dir``.

    Files are picked up in arrival order; ``max_files_per_trigger`` bounds
    the size of each micro-batch, and ``recursive`` also picks up files in
    subfolders.  The schema is fixed, so nothing is inferred from the first
    file.
    """
    reader = (spark.readStream.schema(LINES_SCHEMA)
              .option("pathGlobFilter", file_pattern)
              .option("recursiveFileLookup", str(bool(recursive)).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def utc_day(ts: str | F.Column = "received_at") -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def flagged_lines(lines: DataFrame) -> DataFrame:
    """Every line, blank ones included, with its parsed readings and flags.

    Adds ``blank`` (empty or white space once a final CR is dropped) and
    ``usable`` (not blank and all four fields parsed) to the parsed columns.
    """
    parsed = with_reading_columns(
        lines.withColumn("__fields", line_fields(F.col("line")))).select(
        *lines.columns, is_blank(F.col("line")).alias("blank"),
        STATION_ID, YEAR, TEMPERATURE, QUALITY)
    usable = ~F.col("blank")
    for c in (STATION_ID, YEAR, TEMPERATURE, QUALITY):
        usable = usable & F.col(c).isNotNull()
    return parsed.withColumn("usable", usable)


def run_continuously(writer: DataStreamWriter, interval: str = "1 minute") -> StreamingQuery:
    """Start a query that checks for new uploads every ``interval``."""
    return writer.trigger(processingTime=interval).start()


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
