"""A lasting store of tables that grows by loads, each of which counts once.

Every load writes its tables to a new folder of its own and is then entered in
the store's record.  Readers see recorded loads only, so a load that failed half
way leaves nothing behind that counts, and repeating a recorded one adds
nothing.  Nothing is ever deleted or changed in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LoadStore:
    """The store in folder ``path``; it may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def finished(self) -> dict[str, str]:
        """Folder of every recorded load, in the order of their names.

        If two runs recorded the same load at once, all readers take the same one.
        """
        record = self.spark.read.schema("load string, folder string")
        try:
            rows = record.parquet(f"{self.path}/loads").groupBy("load").agg(F.min("folder").alias("folder")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return dict(sorted((r["load"], r["folder"]) for r in rows))

    def new_folder(self, load: str) -> str:
        """A folder name for the tables of a load that is about to be written."""
        return f"{load}-{uuid.uuid4().hex}"

    def table(self, name: str, folder: str) -> str:
        """Path of one of a load's tables."""
        return f"{self.path}/{name}/load={folder}"

    def record(self, load: str, folder: str) -> None:
        """Make a load count, once all its tables are written."""
        row = self.spark.createDataFrame([(load, folder)], "load string, folder string")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def read(self, name: str, schema: str, folders: list[str] | None = None) -> DataFrame:
        """One table of all recorded loads together, or of the given folders."""
        folders = list(self.finished().values()) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", f"{self.path}/{name}").schema(f"{schema}, load string")
        return reader.parquet(*[self.table(name, folder) for folder in folders]).drop("load")
