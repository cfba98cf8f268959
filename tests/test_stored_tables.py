"""Stored and streamed tables over part files, late days, rejected loads and repeated runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import bag
from thermograph.plans import jobs
from thermograph.plans.full_run import run_full_report
from thermograph.sources.lines import file_verdicts
from thermograph.sources.readings import scan_readings_table, write_readings_table
from thermograph.streaming import jobs as sj
from thermograph.streaming.sinks import UpsertLog
from thermograph.streaming.sources import run_until_drained

LINES = "file_name string, line_no int, received_at timestamp, line string"


def _lines(spark, files):
    """Lines of made-up files, as (name, day of January 2024, lines)."""
    return spark.createDataFrame(
        [(name, i, dt.datetime(2024, 1, day, 12), line) for name, day, lines in files
         for i, line in enumerate(lines, 1)], LINES)


FILES = [("a", 20, ["1\t2000\t3.5\t1", ""]), ("b", 21, ["2\t2001\t4.5\t0.97"]), ("c", 10, ["1\t2000\t5.5\t1", "bad"])]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_any_number_of_files(spark, scratch, parts):
    _lines(spark, FILES).repartition(parts).write.parquet(f"{scratch}/reading_lines.parquet")
    assert bag(sj.stream_yearly_mean(spark, scratch)) == bag([(2000, 4.5), (2001, 4.5)])
    assert sj.stream_ingest_lines(spark, scratch).count() == 4
    day = dt.date(2024, 1, 10)
    assert bag(sj.stream_daily_arrivals(spark, scratch)) == bag(
        [(day, 1, 2, 0, 1), (day.replace(day=20), 1, 2, 1, 1), (day.replace(day=21), 1, 1, 0, 1)])


def test_an_old_day_that_lands_last_is_counted(spark, scratch):
    log = UpsertLog(f"{scratch}/log", ["day", "file_name"])
    for file in FILES:
        _lines(spark, [file]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(LINES).parquet(f"{scratch}/landing")
        run_until_drained(sj.daily_arrivals_stream(stream, log, f"{scratch}/checkpoint"))
    days = sj.daily_totals(log.current(spark, sj.DAILY_FILES_SCHEMA))
    assert {(r.day.day, r.lines) for r in days.collect()} == {(10, 2), (20, 2), (21, 1)}


def test_overwrite_replaces_years_without_new_rows(spark, scratch):
    rows = spark.createDataFrame([(1, 2000, 1.0, 1.0), (1, 2001, 2.0, 1.0)],
                                 "station_id long, year int, temperature double, quality double")
    write_readings_table(rows, f"{scratch}/table")
    write_readings_table(rows.where("year = 2001"), f"{scratch}/table", mode="overwrite")
    assert [r.year for r in scan_readings_table(spark, f"{scratch}/table").collect()] == [2001]


def test_a_load_without_accepted_files_has_no_rows_and_a_full_report(spark, scratch):
    lines = _lines(spark, [("a", 1, ["bad", "1\t2000\t3.5\t1"]), ("b", 2, ["x"])])
    lines.write.parquet(f"{scratch}/reading_lines.parquet")
    assert jobs.ingest_lines_strict(spark, scratch).collect() == []
    blank = _lines(spark, [("a", 1, ["bad", "1\t2000\t3.5\t1"]), ("empty", 2, ["", " "])])
    assert bag(file_verdicts(blank)) == bag([("a", False, 2), ("empty", True, 0)])


def test_a_second_full_run_never_doubles_the_readings(spark, scratch):
    lines = _lines(spark, FILES)
    run_full_report(spark, lines, f"{scratch}/out")
    with pytest.raises(AnalysisException):
        run_full_report(spark, lines, f"{scratch}/out")
    assert scan_readings_table(spark, f"{scratch}/out/readings").count() == 4
