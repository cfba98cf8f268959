"""Stored readings table, JSON export and the document collection."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from tests.fixtures import NULLS, GOLDEN, readings
from tests.helpers import bag, rows
from thermograph.schema import DOCUMENTS_SCHEMA, LINES_SCHEMA, READING_COLUMNS
from thermograph.sources import collection
from thermograph.sources import readings as src


def test_write_append_and_scan_round_trip(spark, scratch):
    df = readings(spark, GOLDEN + NULLS)
    path = f"{scratch}/table"
    assert src.write_readings_table(df, path) == len(GOLDEN + NULLS)
    back = src.scan_readings_table(spark, path)
    assert back.columns == list(READING_COLUMNS)
    assert bag(back) == bag(df)
    assert src.write_readings_table(df, path, mode="append") == len(GOLDEN + NULLS)
    twice = src.scan_readings_table(spark, path)
    assert twice.count() == 2 * len(GOLDEN + NULLS)
    assert any(p.startswith("year=__HIVE_DEFAULT_PARTITION__") for p in os.listdir(path))
    per_year = {r[0]: r[1] for r in rows(src.rows_per_year(df))}
    assert per_year[None] == 1 and per_year[2000] == 8


def test_scan_reads_only_requested_years(spark, scratch):
    path = f"{scratch}/table"
    src.write_readings_table(readings(spark, GOLDEN), path, mode="overwrite")
    some = src.scan_readings_table(spark, path, years=[2001, 2002])
    assert bag(some) == bag([r for r in GOLDEN if r[1] in (2001, 2002)])
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "IN (2001,2002)]" in plan


def test_json_records_keep_nulls_and_special_values(spark, scratch):
    df = readings(spark, NULLS + [(9, 2006, float("inf"), float("-inf"))])
    records = [json.loads(r[0]) for r in rows(src.json_records(df))]
    assert all(set(r) == set(READING_COLUMNS) for r in records)
    by_station = {r["station_id"]: r for r in records}
    assert by_station[1]["temperature"] is None
    assert by_station[6]["temperature"] == "NaN"
    assert by_station[9]["temperature"] == "Infinity" and by_station[9]["quality"] == "-Infinity"
    src.export_records(df, f"{scratch}/json")
    assert spark.read.text(f"{scratch}/json").count() == df.count()
    assert math.isnan(float(by_station[7]["quality"]))


def test_exported_records_take_a_fraction_of_their_length(spark, scratch):
    df = spark.range(20_000).selectExpr("id station_id", "cast(2000 + id % 20 as int) year", "id % 400 / 10D temperature", "0.97D quality")
    src.export_records(df, f"{scratch}/json")
    written = sum(f.stat().st_size for f in os.scandir(f"{scratch}/json"))
    assert written < spark.read.text(f"{scratch}/json").agg(F.sum(F.length("value"))).first()[0] / 4


T0 = dt.datetime(2024, 7, 1)


def _documents(spark):
    # Made-up stored loads: file a loaded twice (the second run corrected a
    # reading), file b once.
    rows_ = [("d1", "a", 1, T0, 1, 2000, 10.0, 0.99), ("d2", "a", 1, T0, 2, 2000, 12.0, 0.99),
             ("d3", "a", 3, T0, 1, 2000, 11.0, 0.99), ("d4", "a", 3, T0, 2, 2000, 12.0, 0.99),
             ("d5", "a", 3, T0, 2, 2000, 12.0, 0.99), ("d6", "b", 2, T0, 3, 2001, 5.0, 9.5)]
    return spark.createDataFrame(rows_, DOCUMENTS_SCHEMA)


def test_current_content_keeps_latest_load(spark):
    docs = _documents(spark)
    assert sorted(r[0] for r in rows(collection.current_content(docs))) == ["d3", "d4", "d5", "d6"]
    summary = {r[0]: r for r in rows(collection.load_run_summary(docs))}
    assert summary[1][1:3] == ("a", 2) and summary[1][5] is False
    assert summary[3][2] == 3 and summary[3][5] is True and summary[2][5] is True


def test_new_loads_append_above_existing(spark, scratch):
    docs = _documents(spark)
    lines = spark.createDataFrame(
        [("up1", 1, T0, "5\t2002\t1.0\t0.99"), ("up1", 2, T0, ""),
         ("up1", 3, T0, "5\t2002\t1.0\t0.99"), ("up2", 1, T0, "6\t2002\tbad\t0.99"),
         ("up3", 1, T0, "7\t2003\t2.0\t1")], LINES_SCHEMA)
    new = collection.new_documents(lines, docs, loaded_at_epoch=1_800_000_000)
    path = f"{scratch}/collection"
    assert collection.append_documents(new, path) == 3
    stored = collection.read_documents(spark, path)
    got = rows(stored)
    assert {r[1] for r in got} == {"up1", "up3"}
    assert all(r[2] > 3 for r in got)
    assert len({r[2] for r in got}) == 2
    assert len({r[0] for r in got}) == 3 and all(len(r[0]) == 24 for r in got)
    per_load = rows(collection.documents_per_load(stored))
    assert sorted(r[2] for r in per_load) == [1, 2]
    assert stored.where(F.col("source_file") == "up2").count() == 0


def test_file_numbers_are_dense_across_partitions(spark):
    files = spark.createDataFrame([(f"f{i:03d}",) for i in range(50)], "file_name string")
    numbered = rows(collection.dense_file_numbers(files.repartition(7), start=40))
    assert sorted(r[1] for r in numbered) == list(range(41, 91))
    assert sorted(r[0] for r in numbered) == sorted(f"f{i:03d}" for i in range(50))


def test_document_ids_unique_when_files_span_partitions(spark):
    docs = _documents(spark)
    # Made-up uploads: forty files of three lines each, same line numbers.
    lines = spark.createDataFrame(
        [(f"up{i:02d}", n, T0, f"{i}\t2004\t{n}.5\t0.99") for i in range(40) for n in (1, 2, 3)],
        LINES_SCHEMA)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rows(collection.new_documents(lines, docs, loaded_at_epoch=1_800_000_000))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert len(got) == 120 and len({r[0] for r in got}) == 120
    assert sorted({r[2] for r in got}) == list(range(4, 44))
