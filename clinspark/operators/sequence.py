"""Neighbours and episodes in an ordered sequence per entity (a patient's ICU stays).

A window partitioned by the entity would gather all rows of one entity into
one task, so an entity holding a large share of the rows would stall the job.
Instead the rows are range-partitioned on the whole order (entity, then the
order columns): Spark samples the key range and cuts it into balanced
partitions, splitting even a single entity across tasks. Each row then gets
its dense position ``g`` in the global order from per-partition row counts
(one small row per partition). With ``g``:

- the next or previous row is an equi-join on ``g + 1`` (unique keys, so the
  join is evenly spread), kept only when it belongs to the same entity;
- episode starts are carried forward inside each partition by a running
  window over that partition's rows, and across partitions by the last start
  of the earlier partitions (again one row per partition).

The order must be total (end it with a unique column).

The ranged rows are stored once, with their partition and place, and all later steps read
them from there. Range partitions are sampled anew whenever Spark plans them, so positions
from separate passes would not fit together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinspark.operators.stage import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
G = "_g"
PART = "_part"


def _sort_cols(by: Sequence[str], order: Sequence[str | Column]) -> list[Column]:
    cols = [F.col(b).asc_nulls_last() for b in by]
    cols += [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]
    return cols


def global_positions(df: DataFrame, by: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add ``_g``, the dense 0-based position of each row in the order (by, order), and
    ``_part``, its range partition, with rows sorted inside each partition."""
    keys = _sort_cols(by, order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    with_id = materialize(ranged.withColumn("_mid", mid).withColumn(PART, F.shiftright(F.col("_mid"), _POS_BITS)))
    counts = with_id.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it without keys stays small.
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    out = with_id.join(F.broadcast(before.select(PART, "_before")), PART)
    return out.withColumn(G, F.col("_before") + pos).drop("_mid", "_before")


def with_neighbour(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                   cols: Sequence[str], prefix: str = "next_", offset: int = 1) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the row ``offset`` places
    later (negative: earlier) of the same entity ``by``, in ``order`` (which must be total).

    Also adds ``prefix + 'exists'``, true when such a row exists.
    """
    indexed = global_positions(df, by, order)
    other = indexed.select((F.col(G) - F.lit(offset)).alias(G),
                           *[F.col(b).alias(f"_nb_{b}") for b in by],
                           *[F.col(c).alias(prefix + c) for c in cols])
    joined = indexed.join(other, G, "left")
    same = F.lit(True)
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_nb_{b}"))
    out = joined.withColumn(prefix + "exists", F.coalesce(same, F.lit(False)) & F.col(f"_nb_{by[0]}").isNotNull()
                            if by else F.col(G).isNotNull())
    exists = F.col(prefix + "exists")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(exists, F.col(prefix + c)))
    return out.drop(G, PART, *[f"_nb_{b}" for b in by])


def episodes(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], continues: Column,
             row_id: str, episode: str = "EpisodeID", index: str = "EpisodeIndex",
             size: str = "EpisodeSize") -> DataFrame:
    """Group each entity's ordered rows into episodes.

    ``continues`` is a boolean column, true when the row continues the episode of
    the row just before it (it must be false on an entity's first row). The
    episode id is ``row_id`` of its first row; index is the 1-based position in
    the episode, size the number of rows in it.
    """
    flagged = df.withColumn("_start", ~F.coalesce(continues, F.lit(False)))
    indexed = global_positions(flagged, by, order)
    start_g = F.when(F.col("_start"), F.col(G))
    start_id = F.when(F.col("_start"), F.col(row_id))
    # Inside each range partition: the latest start at or before the row.
    w = Window.partitionBy(PART).orderBy(G).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (indexed.withColumn("_sg", F.max(start_g).over(w))
             .withColumn("_sid", F.max_by(start_id, start_g).over(w)))
    # Across partitions: the last start of all earlier partitions, from one row per
    # partition; a partition without starts inherits through the running frame.
    last = indexed.where("_start").groupBy(PART).agg(F.max(G).alias("_lg"), F.max_by(row_id, G).alias("_lid"))
    parts = indexed.select(PART).distinct().join(last, PART, "left")
    wp = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry_all = parts.select(PART, F.max("_lg").over(wp).alias("_cg"), F.max_by("_lid", "_lg").over(wp).alias("_cid"))
    joined = local.join(F.broadcast(carry_all), PART, "left")
    out = (joined.withColumn(episode, F.coalesce(F.col("_sid"), F.col("_cid")))
           .withColumn("_s", F.coalesce(F.col("_sg"), F.col("_cg")))
           .withColumn(index, (F.col(G) - F.col("_s") + 1).cast("int")))
    sizes = out.groupBy(episode).agg(F.count(F.lit(1)).cast("int").alias(size))
    return out.join(sizes, episode).drop("_start", G, PART, "_sg", "_sid", "_cg", "_cid", "_s")


def with_previous(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], cols: Sequence[str],
                  index: str = "Index", prefix: str = "prev_") -> DataFrame:
    """Number each entity's rows from 1 and add ``prefix + c``, the value of ``c`` on the row before.

    Both come from one stored order. Windows run inside its range partitions only. The row before a partition's
    first one, and the start of an entity that spans several partitions, come from tables of at
    most one row per partition. Rows that are equal in the whole order may change places.
    """
    indexed = global_positions(df, by, order)
    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate([*by, *cols])])
    tails = indexed.groupBy(PART).agg(F.max_by(row, G).alias("_tail"), (F.max(G) + 1).alias(G)).drop(PART)
    spans = indexed.groupBy(*by).agg(F.min(G).alias("_first"), F.min(PART).alias("_low"), F.max(PART).alias("_high"))
    spans = spans.where("_low < _high").select("_first", *[F.col(b).alias(f"_by_{b}") for b in by])
    out = indexed.join(F.broadcast(tails), G, "left")
    out = out.join(F.broadcast(spans), reduce(Column.__and__, [F.col(b).eqNullSafe(F.col(f"_by_{b}")) for b in by]), "left")
    inside = Window.partitionBy(PART).orderBy(G)
    before = F.coalesce(F.lag(row).over(inside), F.col("_tail"))
    out = out.withColumn("_before", before)
    same = reduce(Column.__and__, [F.col(f"_before.c{i}").eqNullSafe(F.col(b)) for i, b in enumerate(by)], F.col("_before").isNotNull())
    start = F.max(F.when(~same, F.col(G))).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = out.withColumn("_same", same).withColumn(index, F.col(G) - F.coalesce("_first", start) + 1)
    out = out.withColumns({prefix + c: F.when(F.col("_same"), F.col(f"_before.c{len(by) + i}")) for i, c in enumerate(cols)})
    return out.drop(G, PART, "_tail", "_first", "_before", "_same", *[f"_by_{b}" for b in by])


def with_running_total(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], amount: str,
                       out: str = "_before") -> DataFrame:
    """Add the sum of ``amount`` over all rows before each one in the order (by, order), whatever their entity."""
    indexed = global_positions(df, by, order)
    sums = indexed.groupBy(PART).agg(F.sum(amount).alias("_sum"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(PART, F.coalesce(F.sum("_sum").over(earlier(Window.orderBy(PART))), F.lit(0)).alias("_carried"))
    inside = F.coalesce(F.sum(amount).over(earlier(Window.partitionBy(PART).orderBy(G))), F.lit(0))
    return indexed.join(F.broadcast(carried), PART).withColumn(out, F.col("_carried") + inside).drop(G, PART, "_carried")
