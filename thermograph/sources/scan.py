"""Scans of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


# Tables of fewer splits than this may be redistributed; larger ones never are.
SMALL_SCAN_SPLITS = 16


def spread(df: DataFrame, keys: Sequence[str] = (), min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow scan over the cluster before CPU-heavy per-row work.

    A small table stored as one row group is scanned by a single task, which
    then parses every line alone.  When the scan has fewer partitions than
    the cluster's default parallelism, and fewer than ``SMALL_SCAN_SPLITS``, the
    rows are redistributed: hashed on
    ``keys`` when given (a unique key spreads evenly and needs no sort), in
    round-robin otherwise.  A larger table is read as it is stored, however
    many cores the cluster has.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(target, SMALL_SCAN_SPLITS):
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
