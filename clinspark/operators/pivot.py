"""Long-to-wide pivot that keeps the last reading per cell.

``pivot_last`` fuses two steps into one grouped aggregation: it keeps, per
(key, variable), the value of the row last in ``order`` (even when that value is
null, so a junk later reading removes an earlier valid one), and spreads the
variables into columns. With a numeric value and a numeric order every buffer is
fixed-width, so Spark plans a hash aggregate with map-side partial aggregation:
the raw rows are reduced per map task before the one shuffle on the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_last(df: DataFrame, keys: Sequence[str], variable: str, values: dict[str, Column],
               order: Column, variables: Sequence[str], names: Sequence[str],
               keep_empty: bool = False) -> DataFrame:
    """One row per ``keys``; column ``names[i]`` holds the last value of ``variables[i]``.

    ``values`` maps a variable to the value column to keep for it (variables not
    in it use ``values['*']``). Rows whose every cell is null are dropped unless
    ``keep_empty``.
    """
    var = F.col(variable)
    aggs = []
    for v, name in zip(variables, names):
        value = values.get(v, values.get("*"))
        aggs.append(F.max_by(value, F.when(var == F.lit(v), order)).alias(name))
    wide = df.groupBy(*keys).agg(*aggs)
    if keep_empty:
        return wide
    any_value = F.col(names[0]).isNotNull()
    for n in names[1:]:
        any_value = any_value | F.col(n).isNotNull()
    return wide.where(any_value)
