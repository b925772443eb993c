"""Time covered by overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_of_intervals(df: DataFrame, keys: Sequence[str], start: str, stop: str) -> DataFrame:
    """Per key: ``intervals``, the first ``start`` and last ``stop``, ``covered`` microseconds, and unbroken ``periods``.

    Overlaps count once, and intervals that touch belong to one period. In the order of their starts, each
    interval adds what lies beyond the furthest stop before it. Every interval must stop after it starts.
    """
    earlier = Window.partitionBy(*keys).orderBy(start, stop).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_reach", F.max(stop).over(earlier))
    fresh = F.col("_reach").isNull() | (F.col(start) > F.col("_reach"))
    added = F.timestamp_diff("MICROSECOND", F.greatest(start, "_reach"), F.col(stop))
    return rows.groupBy(*keys).agg(
        F.count("*").alias("intervals"), F.min(start).alias(start), F.max(stop).alias(stop),
        F.sum(F.greatest(added, F.lit(0))).alias("covered"), F.count_if(fresh).alias("periods"))
