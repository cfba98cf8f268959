"""Files and tables that tasks write to, and read from, the cluster's shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from thermograph.session import new_run_dir


# Texts that Spark hands to Python at a time where memory is short.
BATCH_TEXTS = 1000


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    given = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, given)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand fewer texts at a time to Python in jobs that run inside; Spark and Python each hold a copy of a batch."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_TEXTS))


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Let queries made inside give back the disk of their shuffles when they end; each must store its result and run once."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read again.

    In a loop with joins this is better than a checkpoint, whose estimated size
    is that of the plan behind it and grows with every join.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _located(path: str) -> tuple[FileSystem, str]:
    path = re.sub(r"^file:/+", "/", path)
    return FileSystem.from_uri(f"file://{path}" if path.startswith("/") else path)


def create(path: str) -> pa.NativeFile:
    """A new file for writing; missing folders are made."""
    system, inner = _located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A file for reading at any position."""
    system, inner = _located(path)
    return system.open_input_file(inner)
