"""Stations that stop sending temperatures while uploads continue, noticed in a stream.

After every micro-batch one log holds each station's last report and another
each silence found so far.  A batch reads only what earlier batches wrote, so
one that is replayed after a failure writes the same rows again and a restart
neither loses nor repeats a silence.  A silence is written when an upload
shows it and completed when the station returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.operators.joins import materialize
from thermograph.schema import STATION_ID, TEMPERATURE
from thermograph.streaming.sinks import UpsertLog
from thermograph.streaming.sources import flagged_lines, utc_day

SILENT_AFTER = "interval 720 hours"
COMPACT_EVERY = 50  # batches
LAST_REPORTS_SCHEMA = T.StructType([T.StructField(STATION_ID, T.LongType()),
                                    T.StructField("last_report", T.TimestampType()),
                                    T.StructField("noticed_at", T.TimestampType())])
SILENCES_SCHEMA = T.StructType([*LAST_REPORTS_SCHEMA.fields,
                                T.StructField("resumed_at", T.TimestampType())])


def first_arrivals_after(times: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For every ``due`` time, ``next_arrival``: the earliest received_at later than it, or null.

    A running minimum finds it within the same UTC day; failing that it is the
    first arrival of the next day that has any, from a table with one row per
    calendar day.
    """
    events = times.select("due", F.lit(None).cast("timestamp").alias("arrival")).unionByName(
        arrivals.select(F.col("received_at").alias("due"), F.col("received_at").alias("arrival")))
    events = events.withColumn("day", utc_day("due"))
    later_that_day = Window.partitionBy("day").orderBy(F.desc("due"), F.asc_nulls_first("arrival"))
    later_days = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("day").agg(F.min("arrival").alias("first"))
            .select("day", F.min("first").over(later_days).alias("next_day")))
    return (events.withColumn("same_day", F.min("arrival").over(later_that_day))
            .where(F.col("arrival").isNull()).join(F.broadcast(days), "day")
            .select("due", F.coalesce("same_day", "next_day").alias("next_arrival")))


class SilenceWatch:
    """Follows all stations' reports; its logs lie under ``folder``."""

    def __init__(self, folder: str):
        self.last_reports = UpsertLog(f"{folder}/last_reports", [STATION_ID])
        self.silences = UpsertLog(f"{folder}/silences", [STATION_ID, "last_report"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback for rows of received_at and the station that reported, if any."""
        spark = batch.sparkSession
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.last_reports.compact(spark)
        seen = materialize(batch.distinct())
        known = self.last_reports.current(spark, LAST_REPORTS_SCHEMA, before=batch_id)
        reports = seen.where(F.col(STATION_ID).isNotNull()).select(
            STATION_ID, F.col("received_at").alias("last_report"),
            F.lit(None).cast("timestamp").alias("noticed_at"), F.lit(True).alias("new"))
        spans = (known.withColumn("new", F.lit(False)).unionByName(reports)
                 .groupBy(STATION_ID, "last_report")
                 .agg(F.max("noticed_at").alias("known_since"), F.max("new").alias("new"))
                 .withColumn("resumed_at", F.lead("last_report").over(
                     Window.partitionBy(STATION_ID).orderBy("last_report")))
                 .withColumn("due", F.col("last_report") + F.expr(SILENT_AFTER)))
        spans = materialize(spans)
        noticed = first_arrivals_after(spans.where("known_since is null").select("due").distinct(),
                                       seen.select("received_at").distinct())
        spans = materialize(spans.join(noticed, "due", "left").withColumn(
            "noticed_at", F.coalesce("known_since", F.when(
                F.col("resumed_at").isNull() | (F.col("next_arrival") < F.col("resumed_at")),
                F.col("next_arrival")))))
        newly = F.col("noticed_at").isNotNull() & F.col("known_since").isNull()
        self.silences.write_batch(
            spans.where(newly | (F.col("known_since").isNotNull() & F.col("resumed_at").isNotNull()))
            .select(*SILENCES_SCHEMA.names), batch_id)
        self.last_reports.write_batch(
            spans.where(F.col("resumed_at").isNull() & (F.col("new") | newly))
            .select(*LAST_REPORTS_SCHEMA.names), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """Every silence known now; resumed_at is null while it lasts.

        If a batch ended within an upload, a silence noticed by that upload's
        first lines is void when its other lines hold a report of the station.
        """
        return self.silences.current(spark, SILENCES_SCHEMA).where(
            F.col("resumed_at").isNull() | (F.col("noticed_at") < F.col("resumed_at")))


def silences_stream(lines: DataFrame, watch: SilenceWatch, checkpoint_path: str):
    """Writer that keeps the silences of all stations current; uploads must come in order of arrival."""
    reporting = F.when(F.col(TEMPERATURE).isNotNull(), F.col(STATION_ID)).alias(STATION_ID)
    return (flagged_lines(lines).select("received_at", reporting).writeStream
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(watch.write_batch))
