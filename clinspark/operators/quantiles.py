"""Exact quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.operators.joins import broadcast_bounded
from clinspark.operators.sequence import with_running_total


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with a non-null ``value``: the group and its quantiles, named as in ``quantiles``.

    Quantile q of n sorted values is the one at place (n - 1) * q from 0, interpolated between neighbours. Equal
    values are counted first, and running totals over one global order tell which value holds a place, so no
    task has to hold a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_n"))
    placed = with_running_total(counts, by, [value], "_n")
    groups = placed.groupBy(*by).agg(F.min("_before").alias("_start"), F.sum("_n").alias("_all"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("q")) for name, q in quantiles.items()]))
    wanted = groups.withColumn("_q", wanted).withColumn("_place", (F.col("_all") - 1) * F.col("_q.q"))
    wanted = wanted.select(*[F.col(b).alias(f"_by_{b}") for b in by], F.col("_q.name").alias("_name"), "_place", "_start")
    low, high = (F.col("_start") + end("_place") for end in (F.floor, F.ceil))
    holds = lambda place: (F.col("_before") <= place) & (place < F.col("_before") + F.col("_n"))
    same = [F.col(b).eqNullSafe(F.col(f"_by_{b}")) for b in by]
    hits = placed.join(broadcast_bounded(wanted), [*same, holds(low) | holds(high)])
    below, above = F.max(F.when(holds(low), F.col(value))), F.max(F.when(holds(high), F.col(value)))
    part = F.first("_place") - F.floor(F.first("_place"))
    each = hits.groupBy(*by, "_name").agg((below + (above - below) * part).alias("_value"))
    return each.groupBy(*by).agg(*[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in quantiles])
