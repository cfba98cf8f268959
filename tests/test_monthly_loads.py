"""Monthly loads: runs of their own on a lasting store, repeated and broken off."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import GOLDEN, readings
from tests.helpers import bag
from thermograph.plans import store_jobs
from thermograph.schema import DOCUMENTS_SCHEMA
from thermograph.session import store_dir
from thermograph.sources import monthly
from thermograph.sources.load_store import LoadStore
from thermograph.sources.readings import scan_readings_table

NAN = float("nan")
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def _lines(spark, rows):
    """Made-up uploaded lines as (time of arrival in UTC, line)."""
    return spark.createDataFrame([("f", i, dt.datetime.fromisoformat(at + "+00:00"), line) for i, (at, line) in enumerate(rows)],
                                 "file_name string, line_no int, received_at timestamp, line string")


LINES = [("2024-01-01T00:00:00", "1\t2000\t10\t0.95"), ("2024-01-31T23:59:59.999999", "1\t2000\t20\t0.94"),
         ("2024-02-01T00:00:00", "1\t2000\t40\tNaN"), ("2024-02-02T00:00:00", "1\t2001\tnan\t1"), ("2024-02-03T00:00:00", "x\t\t5\t1"),
         ("2024-03-31T23:59:59", ""), ("2024-03-31T23:59:59", "2\t2001\t-3\t0.1")]


def test_each_month_adds_to_what_earlier_runs_stored(spark, scratch):
    lines = _lines(spark, LINES)
    assert monthly.months_of(lines, "received_at") == [JAN, FEB, MAR]
    assert monthly.load_month(LoadStore(spark, scratch + "/store"), lines, JAN)
    assert monthly.load_month(LoadStore(spark, scratch + "/store"), lines, FEB)
    first = [(JAN, 2000, 2, 2, 10.0, 20.0, 10.0), (FEB, 2000, 1, 3, 25.0, 40.0, 10.0), (FEB, 2001, 1, 1, NAN, NAN, NAN)]
    store = LoadStore(spark, scratch + "/store")
    assert bag(store.read("figures", monthly.FIGURES_SCHEMA)) == bag(first)
    assert not monthly.load_month(store, lines, FEB) and not monthly.load_month(store, lines, JAN)
    assert monthly.load_month(store, lines, MAR)
    assert bag(store.read("figures", monthly.FIGURES_SCHEMA)) == bag([*first, (MAR, 2001, 1, 2, NAN, NAN, -3.0)])
    assert store.read("readings", "year int, temperature double").count() == 5


def test_a_line_is_parsed_once(spark):
    plan = monthly._parsed(_lines(spark, LINES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_lines_are_split_by_month_in_utc(spark, scratch):
    split = monthly.split_by_month(_lines(spark, LINES), "received_at", f"{scratch}/split")
    assert {(r.month, r.line_no) for r in split.collect()} == {(JAN, 0), (JAN, 1), (FEB, 2), (FEB, 3), (FEB, 4), (MAR, 5), (MAR, 6)}
    assert spark.read.parquet(f"{scratch}/split/month=2024-02-01").count() == 3


def test_a_load_that_breaks_off_does_not_count(spark, scratch, monkeypatch):
    store, lines = LoadStore(spark, scratch + "/store"), _lines(spark, LINES)
    with monkeypatch.context() as broken:
        broken.setattr(store, "record", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            monthly.load_month(store, lines, JAN)
    assert store.finished() == {} and store.read("figures", monthly.FIGURES_SCHEMA).count() == 0
    assert monthly.load_month(store, lines, JAN)
    assert store.read("figures", monthly.FIGURES_SCHEMA).collect()[0].stored == 2


def test_a_load_recorded_twice_at_once_counts_once(spark, scratch):
    store = LoadStore(spark, scratch + "/store")
    for temperature in (1.0, 2.0):
        folder = store.new_folder("a")
        spark.createDataFrame([(temperature,)], "t double").write.parquet(store.table("x", folder))
        store.record("a", folder)
    assert store.read("x", "t double").count() == 1 and len(store.finished()) == 1


def _documents(spark, rows):
    """Made-up stored documents as (file, load, day of 2024, year, temperature)."""
    return spark.createDataFrame([(str(i), file, run, dt.datetime(2024, *day, tzinfo=dt.timezone.utc), 7, year, temperature, 1.0)
                                  for i, (file, run, day, year, temperature) in enumerate(rows)], DOCUMENTS_SCHEMA)


def test_a_file_replaces_its_own_readings_only(spark, scratch):
    documents = _documents(spark, [
        ("a", 1, (1, 5), 2000, 1.0), ("a", 1, (2, 1), 2001, 2.0), ("b", 2, (1, 9), 2000, 3.0), ("a", 3, (1, 20), 2000, 5.0),
        ("a", 4, (3, 1), 2002, 6.0), ("a", 4, (3, 1), 2002, 6.0)])
    loads = monthly.file_loads(documents)
    expected = [(JAN, 2000, 0, 2, 2, 4.0, 5.0, 3.0), (MAR, 2000, 1, 0, 1, 3.0, 3.0, 3.0), (MAR, 2002, 0, 2, 2, 6.0, 6.0, 6.0)]
    for month in (JAN, MAR, MAR, JAN):
        store = LoadStore(spark, scratch + "/store")
        monthly.replace_month(store, documents, loads, month)
    assert bag(store.read("figures", monthly.REPLACED_SCHEMA)) == bag(expected)
    assert bag(monthly.current_readings(store).select("source_file", "year", "temperature")) == bag(
        [("b", 2000, 3.0), ("a", 2002, 6.0), ("a", 2002, 6.0)])


def test_a_year_that_loses_all_readings_has_no_figures(spark, scratch):
    documents = _documents(spark, [("a", 1, (1, 5), 2000, 1.0), ("a", 2, (2, 5), 2001, 2.0)])
    store, loads = LoadStore(spark, scratch + "/store"), monthly.file_loads(documents)
    for month in (JAN, FEB):
        monthly.replace_month(store, documents, loads, month)
    rows = {(r.month, r.year): tuple(r)[2:] for r in store.read("figures", monthly.REPLACED_SCHEMA).collect()}
    assert rows[FEB, 2000] == (1, 0, 0, None, None, None) and rows[FEB, 2001] == (0, 1, 1, 2.0, 2.0, 2.0)


def test_repeated_runs_append_to_lasting_stores(spark, scratch):
    _lines(spark, LINES[:3]).write.parquet(f"{scratch}/reading_lines.parquet")
    _documents(spark, [("a", 6, (1, 5), 2000, 1.0), ("a", 8, (2, 1), 2001, 2.0)]).write.parquet(f"{scratch}/sensor_documents.parquet")
    for run in (1, 2):
        rows = store_jobs.load_collection_append(spark, scratch).collect()
        assert len(rows) == 2 + 3 * run and len({r.doc_id for r in rows}) == len(rows)
        assert {r.load_run for r in rows} == {6, 8, *range(9, 9 + run)}
        assert [r.load_run for r in store_jobs.collection_latest_load(spark, scratch).collect()] == [8]
    store = LoadStore(spark, store_dir(spark, "current_collection", scratch))
    assert len(store.finished()) == 2


def test_repeated_runs_append_to_the_readings_table(spark, scratch):
    readings(spark, GOLDEN).write.parquet(f"{scratch}/station_readings.parquet")
    stored = []
    for _ in range(2):
        assert bag(store_jobs.readings_table_write(spark, scratch)) == bag([(2000, 8), (2001, 1), (2002, 2)])
        stored.append(scan_readings_table(spark, store_dir(spark, "station_readings")).count())
    assert stored[1] == stored[0] + len(GOLDEN)
