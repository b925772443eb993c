"""Daily aggregation with a bounded history window.

A daily panel keeps the last ``max_window`` observed dates of each admission and
folds all earlier dates into one summary row dated at the fold date. Dates are
observed dates, not calendar days: gaps are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_non_null(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Column,
                  names: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``; each column separately takes its last non-null value in ``order``."""
    names = list(names or cols)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(n)
            for c, n in zip(cols, names)]
    return df.groupBy(*keys).agg(*aggs)


def observed_dates(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Distinct (keys, date) pairs, each ranked newest first within its keys.

    The window runs over distinct dates only, so its partitions are bounded by
    the number of calendar days of an admission, however many rows it holds.
    """
    dates = df.select(*keys, date).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return dates.withColumn("date_rank", F.dense_rank().over(w))


def cutoffs(dates: DataFrame, keys: Sequence[str], date: str, max_window: int) -> DataFrame:
    """The fold date of each admission: its ``max_window + 1``-th newest date."""
    return (dates.where(F.col("date_rank") == max_window + 1)
            .select(*keys, F.col(date).alias("cutoff_date")))


def fold_dates(df: DataFrame, keys: Sequence[str], date: str, max_window: int,
               out: str = "fold_date") -> DataFrame:
    """Add ``out``: the row's date, or the fold date when the date is at or before it."""
    cut = cutoffs(observed_dates(df, keys, date), keys, date, max_window)
    joined = df.join(cut, list(keys), "left")
    folded = F.when(F.col("cutoff_date").isNotNull() & (F.col(date) <= F.col("cutoff_date")),
                    F.col("cutoff_date")).otherwise(F.col(date))
    return joined.withColumn(out, folded).drop("cutoff_date")
