"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.llm.scratch import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.hash("u", "v")), F.sum(F.hash("v", "u"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node of an edge table (u, v).

    The component is the smallest node that can be reached. Stars are contracted in turn: every node
    passes its smallest neighbour on to its larger ones, then to its smaller ones, until each
    component is one star. Each step is a grouped minimum and a join, so a node with very
    many links never has to fit in one task. Links that hold a null, or lead from a node to itself, are ignored.
    """
    edges = saved(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        low = saved(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "lowest")
        edges = saved(both.where("v > u").union(edges.select("u", F.col("u").alias("v"))).join(low, "u")
                      .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct(), "links")
        low = saved(edges.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        edges = saved(edges.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct(), "links")
        after = _state(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = after
