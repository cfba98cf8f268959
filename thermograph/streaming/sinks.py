"""An idempotent micro-batch sink that keeps the latest row per key.

Stateful streaming aggregations in update mode emit, in every micro-batch,
the groups whose value changed.  ``UpsertLog`` appends each micro-batch
under its own ``batch_id`` folder and never deletes anything.  A batch
replayed after a failure starts from the same stored state and input, so
it repeats the same keys in the same ``batch_id``; reading the log keeps,
for every key, one row of the newest batch, so the repeat is harmless and
the result is the current value of every group.

``compact`` folds the log into a snapshot so reads stay cheap as batches
accumulate: it stores the newest row of every key up to a committed batch in
a fresh folder beside the log and then records that folder in a marker
table.  Readers use the latest recorded snapshot plus the batches after it,
so a compaction that fails before its marker is written is never read.
Nothing is deleted; batch folders older than a recorded snapshot are no
longer read and may be archived by the table's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UpsertLog:
    """Micro-batch log of updated rows under ``path``, keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: store one micro-batch's updated rows."""
        batch.write.mode("append").parquet(f"{self.path}/batch_id={int(batch_id)}")

    @property
    def _snapshot_root(self) -> str:
        return f"{self.path}.snapshots"

    @property
    def _marker_path(self) -> str:
        return f"{self.path}.snapshot_marks"

    def _latest_snapshot(self, spark: SparkSession) -> tuple[int, str] | None:
        """(last batch covered, folder) of the newest recorded snapshot."""
        try:
            marks = spark.read.parquet(self._marker_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing has been written yet
        row = marks.orderBy(F.desc("upto")).select("upto", "path").first()
        return None if row is None else (int(row["upto"]), row["path"])

    def _log_rows(self, spark: SparkSession) -> DataFrame | None:
        """The log as it should be read: latest snapshot plus later batches."""
        try:
            log = spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing has been written yet
        snapshot = self._latest_snapshot(spark)
        if snapshot is None:
            return log
        upto, folder = snapshot
        return (log.where(F.col("batch_id") > upto)
                .unionByName(spark.read.parquet(folder)
                             .withColumn("batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType))))

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        return (rows.withColumn("__rank", F.row_number().over(newest))
                .where(F.col("__rank") == 1).drop("__rank"))

    def compact(self, spark: SparkSession) -> int | None:
        """Snapshot the newest row per key of every committed batch.

        The newest batch in the log may still be in flight (a replay after a
        failure rewrites it), so the snapshot covers the batches before it;
        Spark starts a batch only after the previous one is committed.
        Returns the last batch the latest snapshot covers, or None.
        """
        rows = self._log_rows(spark)
        previous = self._latest_snapshot(spark)
        if rows is None:
            return None
        newest_batch = rows.agg(F.max("batch_id")).first()[0]
        upto = None if newest_batch is None else int(newest_batch) - 1
        if upto is None or upto < 0 or (previous is not None and upto <= previous[0]):
            return None if previous is None else previous[0]
        folder = f"{self._snapshot_root}/upto={upto}-{uuid.uuid4().hex}"
        (self._newest(rows.where(F.col("batch_id") <= upto))
         .drop("batch_id").write.mode("errorifexists").parquet(folder))
        (spark.createDataFrame([(upto, folder)], "upto long, path string")
         .write.mode("append").parquet(self._marker_path))
        return upto

    def current(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The newest row of every key, with the columns of ``schema``.

        With ``before``, only batches before that one count.  Each key has at most one row per batch and one in the snapshot, so
        the window partitions are small however many keys there are.
        """
        rows = self._log_rows(spark)
        if rows is None:
            return spark.createDataFrame([], schema)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        return self._newest(rows).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
