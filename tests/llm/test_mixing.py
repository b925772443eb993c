"""Mixing sources: targets against a loop, shares along the mix, and odd rows. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from clinspark.llm.mixing import mix

SCHEMA = "doc_id long, text string, source string, size string, at int"


def _targets(sizes: dict) -> dict:
    """Share out by weight; whoever is above the limit stops there, and the excess is shared again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = 2 * sizes[s]
            left -= fixed[s]


@pytest.fixture(scope="module")
def rows() -> list:
    rnd = random.Random(11)
    text = lambda n: " ".join(rnd.choice("abcdé") for _ in range(n))
    out = [(i, text(rnd.randint(1, 90)), rnd.choice(["big", "big", "big", "é", "Z", "small", None]), "x", 1) for i in range(300)]
    return [*out, (300, None, "big", "x", 1), (301, "", "only empty", "x", 1), (302, text(9000), "long", "x", 1), (303, "a b", "tiny", "x", 1), out[0]]


def test_targets_and_taken_words(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    order, account = mix(docs, block=64)
    got = account.collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], size(r[1])) for r in rows)
    sizes, source = Counter(), {r[0]: r[2] for r in rows}
    for r in rows:
        sizes[r[2]] += size(r[1])
    want, taken = _targets(sizes), Counter()
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    assert sorted(mix(docs.repartition(5), block=64)[1].collect()) == sorted(got)

    # Read in order, the mix holds each source in its share from the start.
    half, seen = sum(taken.values()) // 2, Counter()
    for r in order.orderBy("slot", "place").collect():
        if sum(seen.values()) < half:
            seen[source[r.doc_id]] += r.n_words
    assert all(abs(seen[s] - want[s] / 2) <= 4 * 64 for s in want)


def test_stretches_cover_documents_in_turn(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", "s", "", 0), (2, "h i j", "s", "", 0)], SCHEMA)
    order, _ = mix(docs, block=4)
    covered = Counter((r.doc_id, r.first_word + i) for r in order.collect() for i in range(r.n_words))
    assert len(covered) == 10 and sum(covered.values()) == 15 and max(covered.values()) == 2


def test_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [t.count() for t in mix(none)] == [0, 0]
    blank = spark.createDataFrame([(1, None, None, "", 0)], SCHEMA)
    assert [tuple(r) for r in mix(blank)[1].collect()] == [(1, 0, 0, 0.0, 0)]
