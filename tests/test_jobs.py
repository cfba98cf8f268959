"""Jobs without a SQL statement, checked against exact expectations."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from tests.fixtures import GOLDEN, NULLS, readings
from tests.helpers import bag, rows
from thermograph.operators import ordering
from thermograph.plans import jobs, store_jobs


def _sort_key(row):
    _, year, temp, _ = row
    year_key = (0, 0) if year is None else (1, year)
    if temp is None:
        temp_key = (0, 0.0)
    elif math.isnan(temp):
        temp_key = (2, 0.0)
    else:
        temp_key = (1, temp)
    return year_key, temp_key


def test_readings_sorted_orders_nulls_first_and_nan_last(spark):
    data = GOLDEN + NULLS + [(8, 2005, -0.0, 0.99), (9, 2005, 0.0, 0.99), (None, None, None, None)]
    df = readings(spark, data).repartition(3)
    got = [tuple(r) for r in ordering.readings_sorted(df).collect()]
    keys = [_sort_key(r) for r in got]
    assert keys == sorted(keys)
    assert bag(got) == bag(data)


def test_readings_sorted_job_keeps_every_row(spark, sf0001):
    result = jobs.readings_sorted(spark, sf0001)
    got = [tuple(r) for r in result.collect()]
    keys = [_sort_key(r) for r in got]
    assert keys == sorted(keys)
    assert len(got) == jobs._readings(spark, sf0001).count()


def test_table_write_and_scan_jobs(spark, sf0001):
    source = jobs._readings(spark, sf0001)
    report = {r[0]: r[1] for r in rows(store_jobs.readings_table_write(spark, sf0001))}
    assert sum(report.values()) == source.count()
    assert report == {r[0]: r[1] for r in rows(source.groupBy("year").count())}
    assert bag(jobs.readings_table_scan(spark, sf0001)) == bag(source)


def test_record_export_job_round_trips(spark, sf0001):
    records = [json.loads(r[0]) for r in jobs.record_export(spark, sf0001).collect()]
    source = rows(jobs._readings(spark, sf0001))

    def value(v):
        if v in ("NaN", "Infinity", "-Infinity"):
            return "NaN" if v == "NaN" else float(v)
        return v
    parsed = [tuple(value(r[k]) for k in ("station_id", "year", "temperature", "quality"))
              for r in records]
    assert bag(parsed) == bag(source)


def test_load_collection_append_job(spark, sf0001):
    existing = jobs._documents(spark, sf0001)
    after = store_jobs.load_collection_append(spark, sf0001)
    top = existing.agg(F.max("load_run")).first()[0]
    new = after.where(F.col("load_run") > top)
    accepted = jobs.ingest_lines_strict(spark, sf0001)
    assert after.count() == existing.count() + accepted.count()
    assert new.count() == accepted.count()
    assert after.select("doc_id").distinct().count() == after.count()
    assert new.select("source_file").distinct().count() == new.select("load_run").distinct().count()
    assert bag(new.select("station_id", "year", "temperature", "quality")) == bag(
        accepted.select("station_id", "year", "temperature", "quality"))
