"""Materialize an intermediate table in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinspark.sources import fs


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint and read it from there.

    Used for small tables that a job reads more than once (the stay labels, the
    panel before the merge) and whose plan cannot be shared between the reads,
    and for rows an iterative algorithm scans many times. The checkpoint lives
    in the folder named by ``spark.checkpoint.dir``, which the whole cluster
    sees, so it also cuts the lineage an executor loss would replay.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(fs.checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A table stored as one large file or row group is read by one task; before
    CPU-heavy row work with no shuffle of its own (text cleaning), its rows are
    spread round-robin over the default parallelism. A table that already
    splits into at least that many tasks is returned unchanged, so large tables
    never pay the extra shuffle. A streaming DataFrame is returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
