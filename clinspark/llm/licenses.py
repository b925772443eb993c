"""Find licence notices in texts.

Templates of notices are indexed by word and position, with the words that are rarest in the corpus: so many of each that a notice
with enough of its words has two of these. The index's words are looked up in every text, and each hit tells where a notice would begin.
Where two words of a template agree on that, the place is confirmed by a mandatory phrase and by the share of the template's words
that stand there in order; others may stand between them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm import words as W

# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices: label, phrase that must be there, text.
TEMPLATES = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "mit license", "licensed under the mit license"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("cc-by", "cc by 4", "licensed under cc by 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("proprietary", "all rights reserved", "all rights reserved"),
]
LEAST_SCORE = 0.8


def _hashes(text: str) -> np.ndarray:
    return next(W.blocks(pa.array([text]), W.ALPHANUMERIC, W.LOWER)).hashes()


def _counts(vocabulary: np.ndarray):
    """Texts that hold each word of the vocabulary; number -1 stands for all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for block in W.blocks(batch["text"], W.ALPHANUMERIC, W.LOWER):
                h = block.hashes()
                at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
                hit = vocabulary[at] == h
                pairs = np.unique(block.row[hit] * len(vocabulary) + at[hit])
                total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                total[-1] += len(block.offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(vocabulary)), -1)), pa.array(total)], ["word", "texts"])

    return count


def _find(h: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places where the words stand one after another."""
    at = np.flatnonzero(h[:max(0, len(h) - len(words) + 1)] == words[0])
    for j in range(1, len(words)):
        at = at[h[at + j] == words[j]]
    return at


def _in_order(words: np.ndarray, text: np.ndarray) -> int:
    """The most of the words that stand in the text in their order."""
    best = np.zeros(len(text) + 1, np.int64)
    for w in words:
        best[1:] = np.maximum(best[1:], best[:-1] + (text == w))
        best = np.maximum.accumulate(best)
    return int(best[-1])


def _agreed(marks: list[tuple[int, int]], length: int) -> Iterator[tuple[int, int]]:
    """Neighbouring beginnings that different words of a template give, up to its length apart. ``marks``: (beginning, position in the template)."""
    marks.sort()
    return ((a, b) for (a, j), (b, k) in zip(marks, marks[1:]) if j != k and b - a <= length)


def _scan(anchors: dict[int, list[tuple[int, int]]], notices: Sequence[tuple[str, str, str]]):
    """``anchors``: hash of a rare word to (template, position) where it stands."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(_hashes(p), label) for p, label in PHRASES.items()]
        templates = [(label, _hashes(key), _hashes(text)) for label, key, text in notices]
        rare = np.sort(np.array(list(anchors), np.uint64))
        for batch in batches:
            for block in W.blocks(batch["text"], W.ALPHANUMERIC, W.LOWER):
                docs, h, bounds = len(block.offsets) - 1, block.hashes(), block.bounds()
                row = block.row - block.first_row
                places: list[list[int]] = [[] for _ in range(docs)]
                base: list[set] = [set() for _ in range(docs)]
                more: list[set] = [set() for _ in range(docs)]
                score = np.zeros(docs)
                for words, label in phrases:
                    for i in _find(h, words):
                        if row[i] == row[i + len(words) - 1]:
                            places[row[i]].append(int(i - bounds[row[i]]))
                            base[row[i]].add(label)
                            score[row[i]] = 1.0
                hit = np.flatnonzero(rare[np.minimum(np.searchsorted(rare, h), len(rare) - 1)] == h)
                marks: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
                for i in hit:
                    for t, j in anchors[int(h[i])]:
                        marks[int(row[i]), t].append((int(i) - j, j))
                for doc, t, a, b in ((doc, t, a, b) for (doc, t), m in marks.items() for a, b in _agreed(m, len(templates[t][2]))):
                    label, key, words = templates[t]
                    first = bounds[doc]
                    after = bounds[doc + 1] if doc + 1 < docs else len(h)
                    # Words put in or left out shift the rest, by the notice's length at most.
                    near = h[max(a - len(words), first):min(b + 2 * len(words), after)]
                    if not len(_find(near, key)):
                        continue
                    share = _in_order(words, near) / len(words)
                    if share >= LEAST_SCORE:
                        more[doc].add(label)
                        score[doc] = max(score[doc], share)
                join = lambda labels: ",".join(sorted(labels))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(block.first_row, docs), pa.array(np.bincount(row, minlength=docs)), pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([join(x) for x in base]), pa.array([join(x | y) for x, y in zip(base, more)]), pa.array(score)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return scan


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Sequence[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """Per document: its words, the places of phrases that name a licence, and the labels of all notices found.

    Columns: doc_id, n_words, n_base (places), first_word and last_word (of the places, from 0, null without any),
    base_labels, labels and score, the best share of a notice found in order. Words are ASCII letters in lower case, digits and
    all characters outside ASCII. Null and empty texts have no words or labels; repeated rows get a row each; an empty
    table gives no rows. Texts may have any length. ``notices`` lists the label, mandatory phrase and text of each notice, which has two words at
    least and may be a whole licence.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = [_hashes(t) for _, _, t in notices]
    vocabulary = np.unique(np.concatenate(texts))
    counts = rows.select("text").mapInArrow(_counts(vocabulary), "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    # One row per word of the templates.
    seen = {r["word"]: r["texts"] for r in counts.collect()}
    idf = {int(w): math.log((1 + seen.get(-1, 0)) / (1 + seen.get(i, 0))) for i, w in enumerate(vocabulary)}
    anchors: dict[int, list[tuple[int, int]]] = {}
    for t, words in enumerate(texts):
        # A notice may lack a few words, and still has two of these.
        places = sorted(range(len(words)), key=lambda j: (-idf[int(words[j])], int(words[j]), j))
        for j in places[:int((1 - LEAST_SCORE) * len(words) + 1e-9) + 2]:
            anchors.setdefault(int(words[j]), []).append((t, j))
    return rows.mapInArrow(_scan(anchors, notices), f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def licenses_query(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
