"""Yearly medians and quantiles of trusted temperatures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators.aggregates import counted, quality_gate
from thermograph.operators.joins import materialize
from thermograph.schema import TEMPERATURE, TRUSTED_QUALITY, YEAR

_INF = float("inf")


def yearly_median(readings: DataFrame, min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Exact median trusted temperature per year, computed without any big group.

    NaN sorts last; an even count gives the mean of the two middle values (NaN
    if either is NaN).
    """
    values = counted(quality_gate(readings, min_quality)).select(YEAR, F.col(TEMPERATURE).alias("value"))
    return exact_median(values.groupBy(YEAR, "value").agg(F.count(F.lit(1)).alias("n")), YEAR)


def exact_median(values: DataFrame, key: str) -> DataFrame:
    """(key, median) of values given with how often each occurs, as (key, value, n).

    1. The distinct values are range-partitioned by key and value and stored,
       so every task holds a sorted slice and recomputation cannot
       move a value to another slice.
    2. Each slice's total per key, prefix-summed over the slices of that
       key, gives the slice's offset; a running sum inside the slice then
       gives every value's first and last position under its key.  Slices
       cover contiguous ranges, so the offset table has at most one row per
       slice and key boundary.
    3. The one or two middle positions are looked up per key.

    No task ever holds more than one slice, however many values a key has.
    """
    sliced = materialize(values.repartitionByRange(key, "value")
                         .withColumn("__slice", F.spark_partition_id()))
    slice_totals = sliced.groupBy(key, "__slice").agg(F.sum("n").alias("__slice_n"))
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        key, "__slice",
        F.coalesce(F.sum("__slice_n").over(earlier), F.lit(0)).alias("__offset"),
        F.sum("__slice_n").over(Window.partitionBy(key)).alias("__total"))
    within = Window.partitionBy(key, "__slice").orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0)
    positioned = (sliced.join(offsets, [key, "__slice"])
                  .withColumn("__last", F.col("__offset") + F.sum("n").over(within))
                  .withColumn("__first", F.col("__last") - F.col("n") + 1))
    low = F.floor((F.col("__total") + 1) / 2)
    high = F.floor(F.col("__total") / 2) + 1

    def holds(position):
        return (F.col("__first") <= position) & (position <= F.col("__last"))

    middle = (positioned.where(holds(low) | holds(high))
              .groupBy(key)
              .agg(F.max(F.when(holds(low), F.col("value"))).alias("__a"),
                   F.max(F.when(holds(high), F.col("value"))).alias("__b")))
    a, b = F.col("__a"), F.col("__b")
    return middle.select(key, F.when(a == b, a).otherwise(a / 2 + b / 2).alias("median"))


def approx_yearly_quantiles(readings: DataFrame, fractions: Sequence[float] = (0.5, 0.95),
                            names: Sequence[str] = ("p50", "p95"),
                            accuracy: int = 10_000,
                            min_quality: float = TRUSTED_QUALITY) -> DataFrame:
    """Approximate quantiles of trusted temperatures per year.

    ``percentile_approx`` keeps a bounded sketch per year; its rank error is
    at most ``n / accuracy`` (0.01 % at the default).  The sketch does not
    order NaN, so NaN is fed to it as +Infinity and restored afterwards: an
    answer of +Infinity stands for NaN when the requested position lies
    among the year's NaN readings, the last positions.
    """
    temp = F.col(TEMPERATURE)
    is_nan = F.isnan(temp)
    stats = (counted(quality_gate(readings, min_quality))
             .groupBy(YEAR)
             .agg(F.count(F.lit(1)).alias("__n"),
                  F.count(F.when(is_nan, 1)).alias("__nan"),
                  F.percentile_approx(F.when(is_nan, F.lit(_INF)).otherwise(temp),
                                      list(fractions), accuracy).alias("__q")))
    cols = []
    for i, (fraction, name) in enumerate(zip(fractions, names)):
        value = F.col("__q")[i]
        position = F.greatest(F.ceil(F.lit(fraction) * F.col("__n")), F.lit(1))
        among_nan = (value == F.lit(_INF)) & (F.col("__nan") > 0) & (
            position > F.col("__n") - F.col("__nan"))
        cols.append(F.when(among_nan, F.lit(float("nan"))).otherwise(value).alias(name))
    return stats.select(YEAR, *cols)
