"""Session construction and the shared folders a job writes to.

Jobs never invent machine-local folders on a cluster.  Intermediate tables go
to the checkpoint directory the cluster configures (``spark.checkpoint.dir``);
job outputs go to ``spark.thermograph.output.dir`` when it is set, otherwise to
a subfolder of the checkpoint directory.  Only a local-mode session without
either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.thermograph.output.dir"


def build_session(master: str | None = None, app_name: str = "thermograph",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Adaptive execution re-plans joins and coalesces partitions from runtime
    statistics, splits skewed join partitions, and all timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes per shuffle partition and per input split: large enough to
# amortize task overhead, small enough to sort and aggregate without heavy
# spilling in a few GB of executor memory.
PARTITION_BYTES = 256 * 1024 * 1024


def recommended_settings(input_bytes: int, min_partitions: int = 200,
                         max_partitions: int = 200_000) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions follow the input volume (one per 256 MB, within
    bounds), which covers the reports that shuffle whole rows (distinct,
    sort, parsing with a rebalance); aggregations shuffle far less after
    their partial aggregate and are merged down by adaptive execution.
    Input splits and the adaptive target size use the same 256 MB, and a
    partition five times the median and above 1 GB counts as skewed.
    """
    partitions = max(min_partitions, min(max_partitions, -(-int(input_bytes) // PARTITION_BYTES)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the configuration.

    A local session without a configured folder gets a fresh temporary one;
    a cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="thermograph-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their per-run output folders."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/thermograph-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of the named job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str, data_dir: str = "") -> str:
    """The lasting folder of a named store, the same in every run; each data folder has its own."""
    owner = f"-{hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:12]}" if data_dir else ""
    return f"{output_root(spark)}/stores/{name}{owner}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
