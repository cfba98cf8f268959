"""Streaming jobs survive stops and restarts without losing or repeating lines."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import bag
from thermograph.operators.extremes import members_at_extreme
from thermograph.sources.lines import parse_lines
from thermograph.streaming import jobs as sj
from thermograph.streaming.sinks import UpsertLog
from thermograph.streaming.sources import run_until_drained


def _land_in_parts(spark, sf001, landing, parts):
    """Split the uploaded lines into files by arrival time, as a landing folder would see."""
    lines = spark.read.parquet(os.path.join(sf001, "reading_lines.parquet"))
    ranked = lines.withColumn("__part", F.ntile(parts).over(
        Window.orderBy("received_at", "file_name")))
    written = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part-{p:03d}")
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        written.append(path)
    return lines, written


def _copy_into(spark, src, landing, name):
    spark.read.parquet(src).coalesce(1).write.parquet(os.path.join(landing, name))


def test_ingest_resumes_exactly_once(spark, sf001, scratch):
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    os.makedirs(landing)
    lines, parts = _land_in_parts(spark, sf001, staging, 4)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    for i, part in enumerate(parts):
        _copy_into(spark, part, landing, f"upload-{i}")
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(landing)
        run_until_drained(sj.ingest_stream(stream, table, checkpoint))
    got = sj.read_ingested(spark, table)
    expected = parse_lines(lines).select(*sj.INGESTED_COLUMNS)
    assert got.count() == expected.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()
    assert bag(got.drop("received_at")) == bag(expected.drop("received_at"))


def test_aggregates_resume_and_update_late_years(spark, sf001, scratch):
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    os.makedirs(landing)
    lines, parts = _land_in_parts(spark, sf001, staging, 3)
    logs = {name: UpsertLog(f"{scratch}/{name}", keys) for name, keys in
            [("mean", ["year"]), ("ext", ["year"]), ("peaks", ["year", "station_id"]),
             ("daily", ["day", "file_name"])]}
    writers = {"mean": sj.yearly_mean_stream, "ext": sj.yearly_extremes_stream,
               "peaks": sj.station_peaks_stream, "daily": sj.daily_arrivals_stream}
    for i, part in enumerate(parts):
        _copy_into(spark, part, landing, f"upload-{i}")
        for name, make in writers.items():
            stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true") \
                .parquet(landing)
            run_until_drained(make(stream, logs[name], f"{scratch}/ck-{name}"))
    parsed = parse_lines(lines).where(F.col("year").isNotNull() & F.col("temperature").isNotNull())
    trusted = parsed.where(F.col("quality") >= 0.95)
    want_mean = trusted.groupBy("year").agg(F.avg("temperature"))
    got_mean = logs["mean"].current(spark, sj.YEARLY_MEAN_SCHEMA)
    assert bag(got_mean) == bag(want_mean)
    want_ext = parsed.groupBy("year").agg(F.count(F.lit(1)), F.max("temperature"),
                                          F.min("temperature"))
    assert bag(logs["ext"].current(spark, sj.YEARLY_EXTREMES_SCHEMA)) == bag(want_ext)
    hottest = sj.hottest_from_peaks(logs["peaks"].current(spark, sj.STATION_PEAKS_SCHEMA))
    assert bag(hottest) == bag(members_at_extreme(parsed))
    daily = sj.daily_totals(logs["daily"].current(spark, sj.DAILY_FILES_SCHEMA))
    assert daily.agg(F.sum("lines")).first()[0] == lines.count()
    assert daily.agg(F.sum("files")).first()[0] == lines.select("file_name").distinct().count()


def test_closed_days_are_written_once_and_final(spark, sf001, scratch):
    staging, landing = f"{scratch}/staging", f"{scratch}/landing"
    os.makedirs(landing)
    lines, parts = _land_in_parts(spark, sf001, staging, 3)
    table, checkpoint = f"{scratch}/days", f"{scratch}/checkpoint"
    for i, part in enumerate(parts):
        _copy_into(spark, part, landing, f"upload-{i}")
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true") \
            .parquet(landing)
        run_until_drained(sj.closed_days_stream(stream, table, checkpoint))
    closed = spark.read.parquet(table)
    assert closed.count() == closed.select("day").distinct().count()
    log = UpsertLog(f"{scratch}/log", ["day", "file_name"])
    stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true") \
        .parquet(landing)
    run_until_drained(sj.daily_arrivals_stream(stream, log, f"{scratch}/ck-log"))
    final = sj.daily_totals(log.current(spark, sj.DAILY_FILES_SCHEMA))
    assert 0 < closed.count() < final.count()
    assert bag(closed) == bag(final.join(closed.select("day"), "day"))


def test_compacted_log_reads_like_the_full_log(spark, scratch):
    schema = sj.YEARLY_MEAN_SCHEMA
    log = UpsertLog(f"{scratch}/compact", ["year"])
    names = [f.name for f in schema.fields]
    batches = [
        [(2001, 1.0), (2002, 2.0), (None, 9.0)],
        [(2001, 1.5), (2003, 3.0)],
        [(2002, 2.5), (None, 8.0)],
    ]
    later = [[(2003, 3.5), (2004, 4.0)], [(2001, 1.75)]]

    def newest(rows_by_batch):
        latest = {}
        for rows in rows_by_batch:
            for row in rows:
                latest[row[0]] = row
        return sorted(latest.values(), key=lambda r: (r[0] is None, r[0] or 0))

    def read():
        rows = log.current(spark, schema).select(*names).collect()
        return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0))

    def write(batch_id, rows):
        log.write_batch(spark.createDataFrame(rows, schema), batch_id)

    assert log.compact(spark) is None
    for i, rows in enumerate(batches):
        write(i, rows)
    assert read() == newest(batches)
    # The newest batch may still be replayed, so it stays outside the snapshot.
    assert log.compact(spark) == len(batches) - 2
    assert read() == newest(batches)
    # A snapshot whose marker was never written is not read.
    spark.createDataFrame([(2001, -1.0)], schema).write.parquet(
        f"{scratch}/compact.snapshots/upto=99-unfinished")
    for j, rows in enumerate(later):
        write(len(batches) + j, rows)
    assert log.compact(spark) == len(batches) + len(later) - 2
    assert read() == newest(batches + later)
    assert log.compact(spark) == len(batches) + len(later) - 2
