"""Jobs on lasting stores; each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.schema import DOCUMENTS_TABLE, LINES_TABLE, READINGS_TABLE
from thermograph.session import new_run_dir, store_dir, table_path
from thermograph.sources import collection, monthly, readings
from thermograph.sources.load_store import LoadStore
from thermograph.sources.scan import spread

_DOCUMENTS = ("doc_id string, source_file string, load_run bigint, loaded_at timestamp, "
              "station_id bigint, year int, temperature double, quality double")


def readings_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings to the lasting, year-partitioned readings table; rows written per year.

    The report counts this run's input rows per year (a scan of the year
    column only), so it stays right when the table already holds rows.
    """
    rows = readings.read_readings(spark, table_path(data_dir, READINGS_TABLE))
    readings.write_readings_table(rows, store_dir(spark, READINGS_TABLE), mode="append")
    return readings.rows_per_year(rows)


def load_collection_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every uploaded file as a new load; the collection after the load.

    The collection is the ``sensor_documents`` table plus the loads that this
    job stored in all its runs on the data folder; nothing stored is ever replaced.
    """
    store = LoadStore(spark, store_dir(spark, "collection", data_dir))
    existing = collection.read_documents(spark, table_path(data_dir, DOCUMENTS_TABLE)).unionByName(store.read("documents", _DOCUMENTS))
    lines = spread(spark.read.parquet(table_path(data_dir, LINES_TABLE)), keys=("file_name", "line_no"))
    load = _now()
    folder = store.new_folder(load)
    collection.append_documents(collection.new_documents(lines, existing), store.table("documents", folder))
    stored = store.read("documents", _DOCUMENTS, [folder])
    collection.documents_per_load(stored).write.parquet(store.table("report", folder))
    store.record(load, folder)
    return existing.unionByName(stored)


def collection_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collection's current content as a table that takes the place of the previous one, and return it.

    Each run adds a version to the store, and the latest one is the table.
    """
    store = LoadStore(spark, store_dir(spark, "current_collection", data_dir))
    load = _now()
    folder = store.new_folder(load)
    collection.write_current_content(collection.read_documents(spark, table_path(data_dir, DOCUMENTS_TABLE)), store.table("documents", folder))
    store.record(load, folder)
    return store.read("documents", _DOCUMENTS, [store.finished()[load]])


def _now() -> str:
    """The time as a name whose order is that of time."""
    return f"{time.time_ns():020d}"


def monthly_store_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads month by month into a new store; the yearly figures each load published."""
    store = LoadStore(spark, new_run_dir(spark, "monthly_loads"))
    lines = spark.read.parquet(table_path(data_dir, LINES_TABLE)).select("file_name", "received_at", "line")
    split = monthly.split_by_month(lines, "received_at", new_run_dir(spark, "lines_by_month"))
    for month in monthly.months_of(lines, "received_at"):
        monthly.load_month(store, split.where(F.col("month") == F.lit(month)).drop("month"), month)
    return store.read("figures", monthly.FIGURES_SCHEMA)


def monthly_store_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a new store up to date month by month from repeated exports; the yearly figures each month published."""
    store = LoadStore(spark, new_run_dir(spark, "monthly_replacements"))
    documents = collection.read_documents(spark, table_path(data_dir, DOCUMENTS_TABLE))
    loads = monthly.file_loads(documents)
    for month in sorted(r[0] for r in loads.select("month").distinct().collect()):
        monthly.replace_month(store, documents, loads, month)
    return store.read("figures", monthly.REPLACED_SCHEMA)
