"""Find benchmark items in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so an item and a copy with other values have the same
template. A capitalised word that begins a sentence may be a name or not, so windows are taken both ways. Windows of
documents and of the benchmark are joined on their hash. Matches on one alignment are then checked: a changed value must be
changed alike wherever the item repeats it, and different values must stay different. Windows with a slot that breaks this don't count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm import words as W
from clinspark.llm.scratch import documents, saved

UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "pounds", "ml", "l", "litres", "liters", "seconds", "minutes",
         "hours", "days", "weeks", "months", "years", "dollars", "euros", "percent"]
# Size of the bitmap that tells which windows the benchmark may hold, as a power of two: 8 MB for a benchmark of any size.
BITS = 26
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _text_hash(text: str) -> np.ndarray:
    return next(W.blocks(pa.array([text]), W.ALPHANUMERIC, W.LOWER)).hashes()


_UNIT_HASHES = np.sort(np.concatenate([_text_hash(u) for u in UNITS]))
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[10, 13, *b".!?:;\"'([|"]] = True


def _whole_numbers(block: W.Block) -> W.Block:
    """The block with numbers such as 1,200.5 as one word."""
    data, start, end = block.data, block.start, block.end
    digit = lambda at: (data[at] >= 48) & (data[at] <= 57)
    joined = np.zeros(len(start) + 1, bool)
    if len(start) > 1:
        mark = data[end[:-1]]
        joined[1:-1] = ((start[1:] - end[:-1] == 1) & ((mark == 44) | (mark == 46)) & digit(end[:-1] - 1) & digit(start[1:])
                        & (block.row[1:] == block.row[:-1]))
    return replace(block, start=start[~joined[:-1]], end=end[~joined[1:]], row=block.row[~joined[:-1]])


def _templates(block: W.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the same with placeholders for numbers, names and units, and that with names at the start of sentences too."""
    h, data = block.hashes(), block.data
    if not len(h):
        return h, h, h
    out = h.copy()
    initial = data[block.start]
    digit = (initial >= 48) & (initial <= 57)
    # A name begins with a capital and goes on in small letters.
    upper = lambda at: (data[at] >= 65) & (data[at] <= 90)
    second = np.minimum(block.start + 1, len(data) - 1)
    opens = np.ones(len(h), bool)
    gap = block.start[1:] - block.end[:-1]
    opens[1:] = (block.row[1:] != block.row[:-1]) | _ENDS_SENTENCE[data[block.end[:-1]]] | ((gap > 1) & _ENDS_SENTENCE[data[block.start[1:] - 1]])
    name = upper(block.start) & (block.end - block.start > 1) & ~upper(second)
    unit = _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, h), len(_UNIT_HASHES) - 1)] == h
    out[unit], out[name & ~opens], out[digit] = _UNIT, _NAME, _NUMBER
    return h, out, np.where(name & opens, _NAME, out)


def _windows(window: int, lengths: Sequence[int], known: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of each text: its number of words, the window's place, key and the words in its slots (0 elsewhere).

    The key is the hash of the template, or of the words themselves where over half of them are slots. Windows shorter than
    ``window`` are taken word for word. With ``known`` only windows that it may hold are given; without it, short windows
    only of texts of that length.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.select([c for c in batch.schema.names if c != "text"])
            for block in W.blocks(batch["text"], W.ALPHANUMERIC, W.LOWER):
                block = _whole_numbers(block)
                words, *templates = _templates(block)
                first = block.bounds()
                size = np.diff(first)
                for length in lengths:
                    n = max(0, len(words) - length + 1)
                    row = block.row[:n] - block.first_row
                    fits = block.row[:n] == block.row[length - 1:]
                    if known is None and length < window:
                        fits &= size[row] == length
                    exact, before = W.grams(words, length), None
                    for template in templates if length == window else [words]:
                        own = np.append(0, np.cumsum(template > 3))
                        keys = np.where(2 * (own[length:] - own[:n]) >= length, W.grams(template, length), exact) if n else exact
                        wanted = fits if before is None else fits & (keys != before)
                        if known is not None:
                            slot = keys >> np.uint64(64 - BITS)
                            wanted = wanted & (known[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                        before, at = keys, np.flatnonzero(wanted)
                        if len(at):
                            slots = np.where(template <= 3, words, np.uint64(0)).view(np.int64)[at[:, None] + np.arange(length)]
                            columns = [pa.array(size[row[at]]), pa.array(at - first[row[at]]), pa.array(keys[at].view(np.int64)),
                                       pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * length), pa.array(slots.ravel()))]
                            yield pa.RecordBatch.from_arrays([*ids.take(pa.array(row[at] + block.first_row)).columns, *columns],
                                                             [*ids.schema.names, "n_words", "at", "key", "slots"])

    return find


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit for each value that the first bits of a key can have."""
    slot = F.shiftrightunsigned("key", 64 - BITS)
    parts = windows.groupBy(F.shiftright(slot, 6).alias("part")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) & 63 as int))")).alias("bits"))
    table, out = parts.toArrow(), np.zeros(1 << BITS - 6, np.uint64)
    out[table["part"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, text_key, item_id, share): documents that hold at least ``coverage`` of a benchmark item's words.

    Only words in matching, consistent template windows of ``window`` words count. Windows that are mostly numbers, names and
    units, and items shorter than a window, must be found word for word; leave items out of ``benchmark`` that are common phrases.
    ``text_key`` tells rows apart that share an id. Null and empty texts match nothing; repeated rows count as one; texts may have any length;
    an empty table on either side gives no rows. The driver gets no text, only a bitmap of fixed size that spares the join most windows.
    """
    rows = documents(docs, id_col, text_col)
    kind, item_kind = rows.schema["doc_id"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    found = "n_words long, at long, key long, slots array<long>"
    items = documents(benchmark, item_col, item_text_col).withColumnsRenamed({"doc_id": "item_id", "text_key": "item_key"})
    items = saved(items.mapInArrow(_windows(window, range(1, window + 1)), f"item_id {item_kind}, item_key long, {found}"), "benchmark-windows")
    lengths = sorted(r[0] for r in items.select(F.size("slots")).distinct().collect())
    own = rows.mapInArrow(_windows(window, lengths, _bitmap(items)), f"doc_id {kind}, text_key long, {found}").drop("n_words")
    own = own.withColumnsRenamed({"at": "place", "slots": "values"})
    match = ["doc_id", "text_key", "item_id", "item_key", "n_words"]
    pairs = F.filter(F.arrays_zip("slots", "values"), lambda p: p["slots"] != 0)
    hits = own.join(items, "key").select(*match, (F.col("place") - F.col("at")).alias("shift"), F.struct("at", F.size("slots").alias("n"), pairs.alias("pairs")).alias("hit"))
    # An alignment has at most a few windows for each word of the item.
    lines = hits.groupBy(*match, "shift").agg(F.collect_set("hit").alias("hits"))
    lines = lines.withColumn("pairs", F.array_distinct(F.flatten("hits.pairs")))
    breaks = lambda p: (p["slots"] != p["values"]) & F.exists("pairs", lambda q: (q["slots"] == p["slots"]) != (q["values"] == p["values"]))
    lines = lines.withColumn("broken", F.filter("pairs", breaks))
    whole = F.filter("hits", lambda h: ~F.arrays_overlap(h["pairs"], F.col("broken")))
    covered = lines.select(*match, F.explode(whole).alias("hit")).select(*match, F.explode(F.expr("sequence(hit.at, hit.at + hit.n - 1)")).alias("word"))
    share = F.count_distinct("word") / F.col("n_words")
    return covered.groupBy(*match).agg(share.alias("share")).where(F.col("share") >= coverage).select("doc_id", "text_key", "item_id", "share")


def benchmark_matches_query(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    docs, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).drop("text_key")
