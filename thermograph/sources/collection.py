"""The stored document collection built by repeated bulk loads.

Every run of the loader appends all readings of an export file as a new load
with its own ``load_run`` and never clears earlier loads, so the collection
holds each file once per run.  Queries over the collection either count
every stored document (as the loader's own queries do) or first reduce it to
its current content, the latest load of each source file.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.operators.joins import join_small, materialize
from thermograph.schema import DOCUMENT_COLUMNS, DOCUMENTS_SCHEMA, READING_COLUMNS
from thermograph.sources.lines import accepted_readings, file_verdicts


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The collection with its standard columns and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in DOCUMENTS_SCHEMA.fields])


def latest_loads(documents: DataFrame) -> DataFrame:
    """Per source file, its largest load_run (one row per file)."""
    return documents.groupBy("source_file").agg(F.max("load_run").alias("load_run"))


def current_content(documents: DataFrame) -> DataFrame:
    """Documents of each source file's latest load, all columns unchanged.

    Earlier loads of the same file are left out, so each file's readings
    count once; repeated readings inside the latest load stay.  The per-file
    table is counted before it is broadcast to the semi join.
    """
    return join_small(documents, latest_loads(documents), ["source_file", "load_run"],
                      how="left_semi")


def write_current_content(documents: DataFrame, path: str) -> int:
    """Write the current content as a table, replacing the previous one there."""
    observation = Observation("current_content")
    (current_content(documents)
     .observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(path))
    return int(observation.get["rows"])


def load_run_summary(documents: DataFrame) -> DataFrame:
    """Per load: source file, documents inserted, first and last insert time, latest flag.

    Documents are reduced to one row per load first; the latest flag then
    compares each load with the newest load of its file through a window
    over that per-load table, whose groups are a file's few loader runs.
    """
    loads = documents.groupBy("load_run").agg(
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("documents"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    newest = F.max("load_run").over(Window.partitionBy("source_file"))
    return loads.select("load_run", "source_file", "documents", "first_loaded_at",
                        "last_loaded_at", (F.col("load_run") == newest).alias("is_latest"))


def load_changes(documents: DataFrame) -> DataFrame:
    """Readings whose number of copies differs between a load and the file's previous one.

    Copies are counted per load and reading first.  Each count then stands
    for "now" in its own load and for "before" in the next load of the file,
    and one aggregate brings both together, so no two loads are ever joined
    row by row.  The per-load table that names the next load is counted
    before it is broadcast.
    """
    reading = list(READING_COLUMNS)
    by_file = Window.partitionBy("source_file").orderBy("load_run")
    loads = documents.select("source_file", "load_run").distinct().select(
        "source_file", "load_run", F.lag("load_run").over(by_file).alias("previous_run"),
        F.lead("load_run").over(by_file).alias("next_run"))
    copies = documents.groupBy("source_file", "load_run", *reading).agg(F.count(F.lit(1)).alias("copies"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.when(F.col("previous_run").isNotNull(), F.col("load_run")).alias("compared_run"),
                 none.alias("before"), F.col("copies").alias("now")),
        F.struct(F.col("next_run").alias("compared_run"), F.col("copies").alias("before"), none.alias("now")))
    return (join_small(copies, loads, ["source_file", "load_run"])
            .select("source_file", *reading, F.inline(sides))
            .where(F.col("compared_run").isNotNull())
            .groupBy("source_file", F.col("compared_run").alias("load_run"), *reading)
            .agg(F.sum("before").alias("copies_before"), F.sum("now").alias("copies_now"))
            .where(F.col("copies_before") != F.col("copies_now")))


def new_documents(lines: DataFrame, existing: DataFrame, loaded_at_epoch: int | None = None) -> DataFrame:
    """Documents one loader run adds: one new load per accepted uploaded file.

    A file with a bad non-blank line adds nothing.  Each accepted file gets a
    ``load_run`` above every existing one, numbered without gaps; documents
    get a fresh 24-hex id made of the load time, the load run and the line
    number, unique within the run.  The per-file numbering is stored once,
    so a retried task gets the same numbers.
    """
    epoch = int(time.time()) if loaded_at_epoch is None else int(loaded_at_epoch)
    verdicts = materialize(file_verdicts(lines))
    base = existing.agg(F.coalesce(F.max("load_run"), F.lit(0)).alias("base")).first()["base"]
    numbered = materialize(dense_file_numbers(
        verdicts.where(F.col("accepted")).select("file_name"), int(base)))
    accepted = accepted_readings(lines, verdicts)
    with_runs = join_small(accepted, numbered, ["file_name"])
    return with_runs.select(
        F.concat(_hex8(F.lit(epoch)), _hex8(F.col("load_run").bitwiseAND(0xFFFFFFFF)),
                 _hex8(F.col("line_no").cast("long"))).alias("doc_id"),
        F.col("file_name").alias("source_file"),
        F.col("load_run").cast("bigint").alias("load_run"),
        F.to_timestamp(F.lit(epoch)).alias("loaded_at"),
        "station_id", "year", "temperature", "quality",
    ).select(*DOCUMENT_COLUMNS)


# A row position from monotonically_increasing_id: partition index above bit
# 33, the row's index inside its partition below it.
_POSITION_BITS = 33


def dense_file_numbers(files: DataFrame, start: int) -> DataFrame:
    """Number the rows of a one-row-per-file table ``start + 1``, ``start + 2``, ... without gaps.

    Each row's index inside its partition plus the number of rows in all
    earlier partitions gives a contiguous number; the offsets come from a
    table with one row per partition, so no task holds all files.  Positions
    are stored with the rows before they are used, so a retried task numbers
    the same rows the same way.
    """
    stored = materialize(files.select(
        "file_name", F.monotonically_increasing_id().alias("__pos")))
    located = stored.select(
        "file_name",
        F.shiftrightunsigned("__pos", _POSITION_BITS).alias("__part"),
        F.col("__pos").bitwiseAND((1 << _POSITION_BITS) - 1).alias("__index"))
    sizes = located.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part", (F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows"))
        .alias("__offset"))
    return join_small(located, offsets, ["__part"]).select(
        "file_name",
        (F.lit(int(start)) + F.col("__offset") + F.col("__index") + 1).alias("load_run"))


def _hex8(c):
    return F.lpad(F.lower(F.hex(c)), 8, "0")


def documents_per_load(new_docs: DataFrame) -> DataFrame:
    """Report of a loader run: documents inserted per new load."""
    return new_docs.groupBy("load_run", "source_file").agg(
        F.count(F.lit(1)).alias("documents"))


def append_documents(new_docs: DataFrame, path: str) -> int:
    """Append new documents to the collection stored at ``path``; never replaces."""
    observation = Observation("documents_appended")
    (new_docs.observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").parquet(path))
    return int(observation.get["rows"])
