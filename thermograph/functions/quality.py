"""The sensor-quality gate as a column predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermograph.schema import QUALITY, TRUSTED_QUALITY


def is_trusted(min_quality: float = TRUSTED_QUALITY, column: str = QUALITY) -> Column:
    """True when the quality is at least ``min_quality``.

    Null quality yields null, which every filter treats as false.  Spark
    orders NaN above every number, so a NaN quality passes, and the
    comparison is inclusive: exactly 0.95 passes the default gate.
    """
    return F.col(column) >= F.lit(float(min_quality))
