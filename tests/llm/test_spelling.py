"""Spelling variants against a comparison of all pairs, on made-up words with made-up misspellings."""

import random
import re
from collections import Counter

from clinspark.llm import spelling
from clinspark.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, block string"


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts: list) -> set:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 10 * n[w] else None for w, f in form.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


def _texts(seed: int) -> list:
    rnd = random.Random(seed)
    letters = "aaeeitnséÀ"
    words = ["".join(rnd.choice(letters) for _ in range(rnd.randint(5, 11))) for _ in range(60)]
    words += ["a" * 7, "a" * 8, "a" * 9, "banana" * 900, "banana" * 900 + "s", "×÷×÷×÷×"]
    texts = []
    for w in words:
        for _ in range(rnd.choice([1, 2, 30, 400]) if len(w) < 99 else 2):
            texts.append(w if rnd.random() < 0.5 else w.capitalize())
        for _ in range(12):
            at, kind = rnd.randrange(len(w)), rnd.randrange(3)
            texts += [w[:at] + (rnd.choice(letters) if kind else "") + w[at + (kind < 2):]] * 2
    rnd.shuffle(texts)
    return [" ".join(texts[i::40]) for i in range(40)] + [None, "", "12 _ 9", "one\tshort"]


def _check(spark, texts: list) -> None:
    docs = spark.createDataFrame([(i % 30, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(texts)


def test_equals_all_pairs(spark):
    _check(spark, _texts(1))


def test_small_tiles_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 3)
    _check(spark, _texts(2))


def test_forms_lead_to_the_last(spark):
    _check(spark, ["planeten " * 2, "planete " * 20, "planeta " * 200, "planeta's "])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
