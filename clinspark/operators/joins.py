"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is broadcast to every executor by row count.
MAX_BROADCAST_ROWS = 100_000


def broadcast_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for a lookup table whose row count is checked first.

    The check reads at most ``max_rows + 1`` rows. A larger table gets no hint and
    Spark plans a shuffled join for it instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
