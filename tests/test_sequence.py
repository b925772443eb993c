"""Sequence neighbours and episodes against a brute-force computation, with a hot entity."""

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.operators.sequence import episodes, global_positions, with_neighbour, with_previous, with_running_total


def _rows(seed=3, gaps=(0, 1, 2, 5, 40)):
    # Made-up sequence: entity 1 holds most rows, a few small entities around it.
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for entity, n in ((0, 5), (1, 900), (2, 1), (3, 40)):
        t = 0
        for _ in range(n):
            t += rnd.choice(gaps)  # repeated times are broken by the id
            rows.append((entity, t, rid))
            rid += 1
    rnd.shuffle(rows)
    return rows


def _brute(rows):
    by_entity = {}
    for e, t, r in rows:
        by_entity.setdefault(e, []).append((t, r))
    nxt, ep = {}, {}
    for e, items in by_entity.items():
        items.sort()
        start, start_pos = None, 0
        for i, (t, r) in enumerate(items):
            nxt[r] = items[i + 1][1] if i + 1 < len(items) else None
            cont = i > 0 and 0 < t - items[i - 1][0] <= 3
            if not cont:
                start, start_pos = r, i
            ep[r] = (start, i - start_pos + 1)
    sizes = {}
    for r, (s, _) in ep.items():
        sizes[s] = sizes.get(s, 0) + 1
    return nxt, {r: (s, i, sizes[s]) for r, (s, i) in ep.items()}


def _split(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _unsplit(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_dense_and_ordered(spark):
    _split(spark)
    try:
        df = spark.createDataFrame(_rows(), "e long, t long, r long")
        got = global_positions(df, ["e"], ["t", "r"]).select("e", "t", "r", "_g", "_part").collect()
    finally:
        _unsplit(spark)
    assert len({x._part for x in got}) > 4
    ordered = sorted(got, key=lambda x: (x.e, x.t, x.r))
    assert [x._g for x in ordered] == list(range(len(got)))


@pytest.mark.parametrize("gaps", [(0, 1, 2, 5, 40), (1, 2)])
def test_neighbours_and_episodes_match_brute_force(spark, gaps):
    # With gaps of 1 or 2 only, each entity is one long episode crossing every partition.
    rows = _rows(gaps=gaps)
    want_next, want_ep = _brute(rows)
    _split(spark)
    try:
        df = spark.createDataFrame(rows, "e long, t long, r long")
        nb = {x.r: x.next_r for x in with_neighbour(df, ["e"], ["t", "r"], ["r"]).collect()}
        prev = with_neighbour(df, ["e"], ["t", "r"], ["t"], prefix="prev_", offset=-1)
        gap = F.col("t") - F.col("prev_t")
        cont = F.col("prev_exists") & (gap > 0) & (gap <= 3)
        ep = {x.r: (x.EpisodeID, x.EpisodeIndex, x.EpisodeSize)
              for x in episodes(prev, ["e"], ["t", "r"], cont, row_id="r").collect()}
    finally:
        _unsplit(spark)
    assert nb == want_next
    assert ep == want_ep


def test_large_sequences_match_a_plain_window(spark):
    # Made-up sequence of 1,500,000 rows under default settings; entity 0 holds a third of them.
    n = 1_500_000
    entity = F.when(F.col("id") % 3 == 0, 0).otherwise(F.xxhash64("id") % 200_000)
    df = spark.range(n).select(entity.alias("e"), (F.xxhash64("id", F.lit(1)) % 5000).alias("t"), F.col("id").alias("r"))
    w = Window.partitionBy("e").orderBy("t", "r")
    want = df.select("r", F.lead("r").over(w).alias("want"))
    got = with_neighbour(df, ["e"], ["t", "r"], ["r"])
    assert got.join(want, "r").where(~F.col("next_r").eqNullSafe(F.col("want"))).count() == 0
    previous = with_neighbour(df, ["e"], ["t", "r"], ["t"], prefix="prev_", offset=-1)
    found = episodes(previous, ["e"], ["t", "r"], F.col("prev_exists") & (F.col("t") - F.col("prev_t") <= 30), row_id="r")
    rows = found.agg(F.count("*"), F.count_distinct("r"), F.count_if(F.col("EpisodeIndex") == 1), F.count_distinct("EpisodeID")).first()
    assert rows[0] == rows[1] == n
    assert rows[2] == rows[3]


def test_previous_and_totals_with_hot_entity(spark):
    rows = _rows()
    _split(spark)
    try:
        df = spark.createDataFrame(rows, "entity long, t long, id long")
        got = {r.id: (r.Index, r.prev_id) for r in with_previous(df, ["entity"], ["t", "id"], ["id"]).collect()}
        total = {r.id: r._before for r in with_running_total(df, ["entity"], ["t", "id"], "t").collect()}
        parts = global_positions(df, ["entity"], ["t", "id"]).where("entity = 1").groupBy("_part").count().count()
    finally:
        _unsplit(spark)
    want, before, last = {}, {}, None
    for entity, t, i in sorted(rows):
        same = last and last[0] == entity
        want[i] = (want[last[2]][0] + 1 if same else 1, last[2] if same else None)
        before[i] = before[last[2]] + last[1] if last else 0
        last = (entity, t, i)
    assert got == want and total == before
    assert parts > 5
