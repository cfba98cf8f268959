"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before
kept.  ``run`` writes every stage's result to the shared folder and reads it
again for the next, so that a lost executor costs one stage at most.  A result
is deleted as soon as the next one is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import decontaminate, packing, quality, repeats, simhash
from thermograph.llm.shared_files import short_lived_shuffles
from thermograph.session import new_run_dir, table_path

# Documents dropped by id: a list of up to so many is sent to every task.
BROADCAST_IDS = 1_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _row_by_row(stage: Stage) -> Stage:
    """Let a stage that decides by doc_id decide on every row, also where ids are missing or repeated.

    Such tables are stored with a unique key in the order of their ids, rows
    without an id last, and the key takes the id's place during the stage.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
            return stage(spark, docs, data_dir)
        given = max(docs.columns, key=len) + "_given"  # longer than every other name
        folder = new_run_dir(spark, "keyed")
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        with short_lived_shuffles(spark):  # else the sorted texts would lie on disk twice during the stage
            ordered.withColumns({given: F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}).write.parquet(f"{folder}/docs")
        kept = stage(spark, spark.read.parquet(f"{folder}/docs"), data_dir)
        return kept.select(*[F.col(given).alias(c) if c == "doc_id" else F.col(c) for c in docs.columns])

    return run


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(decontaminate.bounded(ids.select("doc_id").distinct(), BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")  # the whole row stands for its id
    # As a generated row the verdict is worked out before the filter; a plain column would be worked out in it again.
    verdicts = quality.judge_documents(rows).select(F.inline(F.array(F.struct("doc_id", "kept"))))
    return verdicts.where("kept").select("doc_id.*")


@_row_by_row
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, radius=4)
    return _without(docs, simhash.materialize(groups.where("doc_id <> component_id")))


@_row_by_row
def without_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long strings that an earlier document holds."""
    return repeats.cut_repeats(docs, length=50).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@_row_by_row
def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _without(docs, simhash.materialize(decontaminate.find_leaks(docs, items)))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    pieces = packing.token_pieces(docs, capacity=2048, end_id=0)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_repeated_strings),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        with short_lived_shuffles(spark):  # else shuffled texts would lie on disk during the next stage
            result.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            last = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            last.getFileSystem(spark._jsc.hadoopConfiguration()).delete(last, True)
    return docs
