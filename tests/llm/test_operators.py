"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinspark.llm.components import components
from clinspark.llm.decontamination import benchmark_matches
from clinspark.llm.html_text import main_texts
from clinspark.llm.licenses import find_licenses
from clinspark.llm.line_dedup import remove_repeated_lines
from clinspark.llm.near_dedup import near_duplicates
from clinspark.llm.packing import pack
from clinspark.llm.personal_data import personal_data
from clinspark.llm.quality import judge
from clinspark.llm.substring_dedup import remove_repeated_passages
from clinspark.llm.url_rules import RULES, apply_url_rules

WORD = r"[^\x20\x09-\x0D]+"
# The further columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, text_key string, runs string, host int"


def _texts() -> list:
    """Made-up documents: copies, near copies, a shared passage, repeated lines, and null, empty and long texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeéf") for _ in range(rnd.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rnd.choice(words) + rnd.choice(["", "", "", ".\n", ","]) for _ in range(n))
    shared, base = text(50), text(120)
    out = [text(rnd.randint(1, 150)) for _ in range(30)] + [base, base, base]
    for _ in range(6):
        near = base.split(" ")
        near[rnd.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    out += [f"{text(20)} {shared} {text(20)}" for _ in range(4)] + ["a b c " * 60, text(6000), "", " \n\t ", None, None, "one"]
    return out


@pytest.fixture(scope="module")
def rows() -> list:
    return [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last row occurs twice.
    return spark.createDataFrame([(*r, "x", None, 1) for r in [*rows, rows[-1]]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, none, rows):
    parts = {i: re.findall(WORD, t or "") for i, t, _ in rows}
    seen = Counter(tuple(p[i:i + 35]) for p in parts.values() for i in range(len(p) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for d, p in parts.items():
        gone = {k for i in range(len(p) - 34) if seen[tuple(p[i:i + 35])] > 1 for k in range(i, i + 35)}
        assert (got[d].n_words, got[d].n_removed) == (len(p), len(gone))
        assert got[d].text == " ".join(w for i, w in enumerate(p) if i not in gone)
    assert remove_repeated_passages(none).count() == 0


def _near_groups(rows):
    """(set size, smallest linked id, kept) of each (id, text), by comparing all pairs."""
    sets = {}
    for i, t in rows:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates(docs, none, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle=2).collect()}
    assert got == _near_groups([r[:2] for r in rows])
    assert near_duplicates(none).count() == 0


def test_near_duplicates_around_the_limit(spark):
    """Copies of one text with 1 to 14 changed words: some are linked only with others that share their changes."""
    rng = np.random.default_rng(3)
    texts = [[f"w{i}" for i in range(120)]]
    for i in range(1, 150):
        text = list(texts[0] if i % 3 else texts[rng.integers(len(texts))])
        for at in rng.choice(120, rng.integers(1, 15), replace=False):
            text[at] = f"x{i}.{at}"
        texts.append(text)
    order = rng.permutation(len(texts))
    rows = [(int(i), " ".join(t)) for i, t in zip(order, texts)]
    expected = _near_groups(rows)
    assert 5 < sum(kept for _, _, kept in expected.values()) < 145
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == expected


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 4), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "u long, v long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_packing_round_trip(docs, none, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found, places = defaultdict(list), defaultdict(list)
    for r in pack(docs, path, size=256, with_ids=True).collect():
        found[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
    for i, t, _ in rows[:-1]:
        pieces = sorted(found[i], key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(n for own in places.values() for _, n in own)
    assert len(places) <= 1.05 * total / 256 + 1
    assert pack(none, path).count() == 0


def test_quality_counts(docs, none, rows):
    got = {r.doc_id: r for r in judge(docs).collect()}
    for i, t, _ in rows:
        w = re.findall(WORD, t or "")
        seen = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        twice = {j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(k, k + 3)}
        lines = [x for x in (t or "").split("\n") if re.search(WORD, x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(twice))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(twice) > len(w))
    assert judge(none).count() == 0


def test_bad_hosts_lose_doubtful_documents(spark):
    # Made-up hosts: one full of short texts, one of good ones.
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, "short", "bad") for i in range(200)] + [(i, f"{good} {i}", "good") for i in range(200, 400)]
    rows += [(400, good + " ###" * 30, "bad"), (401, good, "bad"), (402, good + " #$%" * 30, "good")]
    got = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[401] and not got[0] and got[200] and not got[400]


def test_repeated_lines(spark, none):
    rows = [(1, "a first line here\nshort\nanother line of text"), (2, "own words\na first line here\n\nshort\nend"), (3, "short\nnew"), (4, None), (4, ""), (5, "a first line here")]
    got = sorted(tuple(r) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 0, rows[0][1]), (2, 2, "own words\n\nend"), (3, 0, "short\nnew"), (4, 0, ""), (4, 0, ""), (5, 1, "")]
    assert remove_repeated_lines(none).count() == 0


def test_personal_data(spark, none):
    # Made-up identifiers.
    text = "é a.b@c.de, b%x@y.z-1.q@r.s 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111-1111 1111 +49 (30) 123 456-7 +1 2"
    got = personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).orderBy("doc_id").collect()
    want = [f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in [
        ("email", "a.b@c.de"), ("email", "b%x@y.z-1.q"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 123 456-7")]]
    assert got[0].spans == ",".join(want)
    assert got[0].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
    assert [r.spans for r in got[1:]] == ["", ""]
    assert personal_data(none).count() == 0


def test_personal_data_from_context(spark):
    # Made-up accounts: valid card numbers teach the words before them, which then mark a number that isn't valid.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881",
             "5105105105105100", "4222222222222", "378282246310005", "371449635398431"]
    rows = [(i, f"text {i} account number {c} end") for i, c in enumerate(cards)] + [(99, "my account number 7777-12345 there"), (100, "some other word 7777-12345x there")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[99] == "card:18:28"
    assert got[100] == ""


def test_benchmark_matches(spark, none):
    item = "A train leaves the old station with 30 wagons and Anna counts 12 of them before she falls asleep near the window"
    other = item.replace("30", "41").replace("12", "7").replace("Anna", "Peter")
    mixed = item.replace("12", "30")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    rows = [(1, "Before it. " + item), (2, other), (3, mixed), (4, "A clean text about a train that leaves the station late in the evening, every day"), (5, None), (6, "")]
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert {(1, 7), (2, 7)} <= got <= {(1, 7), (2, 7), (3, 7)}
    assert benchmark_matches(none, items).count() == 0


def test_licenses(spark, none):
    rows = [(1, "x y\nLicensed under the MIT License. the mit license"), (2, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
            (3, None), (4, "license mit")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (10, 2, 5, 8, "mit")
    assert (got[2].n_base, got[2].labels, got[2].first_word) == (0, "mit", None)
    assert (got[3].n_words, got[3].labels, got[4].labels) == (0, "", "")
    assert find_licenses(none).count() == 0


def test_url_rules(spark):
    urls = {"https://www.example.org/es/1": "example.org/es/", "http://EXAMPLE.org/en/19?x": "example.org/en/1", "http://a.org/x": "org/", "http://b.com/de/2#t": "com/de/",
            "http://b.com/x": None, "http://borg/": None, "no url": None, None: None, "http://org": None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.url: r.rule for r in apply_url_rules(pages, spark.createDataFrame(RULES, "verdict string, rule string")).join(pages, "page_id").collect()}
    assert got == urls
    assert apply_url_rules(pages.limit(0), spark.createDataFrame(RULES, "verdict string, rule string")).count() == 0


def test_main_texts(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Cookies</div><article><h1>Head</h1><p>Some <b>bo</b>ld\n &amp; text<p>More</article>"
            "<section class=comments><p>A long reader comment that should not be taken as text of the page</p></section><footer>Foot</footer><script>var a='<p>';</script></body></html>")
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(1, "http://a.b/1", page), (2, "http://a.b/2", page.replace("More", "Other")), (3, None, None), (4, "http://c.d", ""), (5, "http://e.f", deep)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head Some bold & text More", 2: "Head Some bold & text Other", 3: "", 4: "", 5: "deep"}
