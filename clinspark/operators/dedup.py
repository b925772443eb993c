"""Keep the first or last row per key in a given order.

Both run as one grouped aggregation with map-side partial aggregation, so a key
shared by a large share of the rows is reduced inside each map task before the
shuffle. Null keys are equal to each other, as in a GROUP BY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_kept"


def _keep(df: DataFrame, keys: Sequence[str], order: Column, pick) -> DataFrame:
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    kept = df.groupBy(*keys).agg(pick(F.struct(*[F.col(c) for c in rest]), order).alias(_ROW))
    return kept.select(*[F.col(c) if c in keys else F.col(f"{_ROW}.{c}").alias(c) for c in cols])


def keep_first(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order``."""
    return _keep(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per distinct ``keys``: the row with the largest ``order``."""
    return _keep(df, keys, order, F.max_by)


def is_first(df: DataFrame, keys: Sequence[str], seq: str, flag: str = "_first") -> DataFrame:
    """Mark with ``flag`` the rows that ``keep_first`` keeps (``seq`` must be unique).

    The first ``seq`` per key is found by a hash aggregate and joined back on the
    unique ``seq``, whose values spread evenly over the shuffle.
    """
    firsts = df.groupBy(*keys).agg(F.min(seq).alias(seq)).select(seq, F.lit(True).alias(flag))
    return df.join(firsts, seq, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
