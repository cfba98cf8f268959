"""Joins of a large table to a small derived one.

Spark's static planner cannot know how small an aggregate will be, so a plain
join would shuffle the large side.  ``join_small`` materializes the small side
in the reliable checkpoint folder, counts it, and broadcasts it only when the
count is within a stated bound; beyond the bound it falls back to a shuffle
join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.session import checkpoint_dir

# Largest number of rows broadcast to every task: about 100 MB for a per-file
# table of long file names; a yearly table has about a hundred rows.
DEFAULT_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
               null_safe: bool = False,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` to ``small`` on same-named ``keys``.

    ``small`` is computed once and stored; it is broadcast when it has at most
    ``max_broadcast_rows`` rows.  With ``null_safe`` a null key matches a null
    key, so a null year can be a group of its own.  The key columns of the
    result are those of ``large``.
    """
    keys = list(keys)
    stored = materialize(small)
    renamed = stored.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        *[F.col(c) for c in stored.columns if c not in keys],
    )
    if renamed.count() <= max_broadcast_rows:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        term = (large[k].eqNullSafe(renamed[f"__key_{k}"]) if null_safe
                else large[k] == renamed[f"__key_{k}"])
        cond = term if cond is None else cond & term
    joined = large.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__key_{k}" for k in keys])
