"""Remove passages that occur more than once in a corpus.

A window is a number of consecutive words of one text. Its minimiser is the smallest hash
among its short word runs; equal windows have equal minimisers. Consecutive windows with one
minimiser form a run that overlaps heavily, so it travels as one packed string:

1. Every text is cut into runs, kept as small rows of hashes and places.
2. Runs whose minimiser occurs once can't hold a repeated window and are left out.
3. Equal runs are merged before anything moves. A run that occurs twice is repeated as a whole.
4. Where different runs share a minimiser, one packed string of each goes to the minimiser's
   bucket, where sorting the windows counts them. Runs of a very frequent minimiser are
   first cut into single windows with buckets of their own, so no bucket grows without bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm import words as W
from clinspark.llm.scratch import documents, same, saved

# Words in the runs whose smallest hash is the minimiser.
MINIMISER = 6
# Different runs of one minimiser from which its runs are cut into single windows.
CUT_FROM = 1000
_SEGMENT = 1 << 22


def _runs(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                hashes, bounds = block.hashes(), block.bounds()
                for a in range(0, max(0, len(hashes) - window + 1), _SEGMENT):
                    h, row = hashes[a:a + _SEGMENT + window - 1], block.row[a:a + _SEGMENT + window - 1]
                    short = W.grams(h, MINIMISER)
                    # The leftmost smallest hash, with its place in the low bits.
                    low = W.sliding_min((short & np.uint64(2**64 - 2**24)) | np.arange(len(short), dtype=np.uint64), window - MINIMISER + 1)
                    start = np.flatnonzero(row[:len(low)] == row[window - 1:])
                    if not len(start):
                        continue
                    at = (low[start] & np.uint64(2**24 - 1)).astype(np.int64)
                    new = np.ones(len(start), bool)
                    new[1:] = (at[1:] != at[:-1]) | (np.diff(start) > 1)
                    first = np.flatnonzero(new)
                    n = np.diff(np.append(first, len(start)))
                    begin = start[first]
                    rows = row[begin]
                    place = a + begin - bounds[rows - block.first_row]
                    take = pa.array(rows)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(short[at[first]].view(np.int64)),
                        pa.array(W.range_hashes(h, begin, begin + n + window - 1).view(np.int64)),
                        batch["doc_id"].take(take), batch["text_key"].take(take), pa.array(place * 64 + n)],
                        ["minimiser", "run", "doc_id", "text_key", "place"])

    return find


def _pack(window: int):
    """Cut the chosen runs out of their texts as packed strings."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch["text"], batch["runs"]):
                parts, out = text.as_py().encode().split(), []
                for r in runs.as_py():
                    start, n = divmod(r["place"], 64)
                    if r["cut"]:
                        for k in range(n):
                            one = b" ".join(parts[start + k:start + k + window])
                            out.append((None, r["minimiser"], r["run"], k, one))
                    else:
                        out.append((r["minimiser"], r["minimiser"], r["run"], 0, b" ".join(parts[start:start + n + window - 1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["bucket", "minimiser", "run", "shift", "packed"])

    return cut


def _count(window: int):
    """Sort the windows of a partition's buckets; mark those that occur in two runs or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, runs, total = [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = batch["bucket"].to_numpy().view(np.uint64)
            for block in W.blocks(batch["packed"].cast(pa.string())):
                h = block.hashes()
                start = np.flatnonzero(block.row[:max(0, len(h) - window + 1)] == block.row[window - 1:])
                row = block.row[start]
                k = start - block.bounds()[row - block.first_row]
                found.append((bucket[row], W.range_hashes(h, start, start + window), total + row, k))
            runs.append(batch.select(["minimiser", "run", "shift"]))
            total += batch.num_rows
        if not total:
            return
        bucket, digest, row, k = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((digest, bucket))
        equal = (np.diff(bucket[order]) == 0) & (np.diff(digest[order]) == 0)
        twice = np.zeros(len(order), bool)
        twice[1:] |= equal
        twice[:-1] |= equal
        hit = order[twice]
        mask = np.zeros(total, np.int64)
        np.bitwise_or.at(mask, row[hit], np.int64(1) << k[hit])
        table = pa.Table.from_batches(runs)
        table = table.append_column("mask", pa.array(mask << table["shift"].to_numpy()))
        yield from table.filter(pa.array(mask != 0)).select(["minimiser", "run", "mask"]).combine_chunks().to_batches()

    return count


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(batch["text"], batch["runs"]):
                parts = text.as_py().encode().split()
                gone = 0
                if runs.is_valid and len(runs):
                    places = runs.values.field("place").to_numpy() // 64
                    masks = runs.values.field("mask").to_numpy()
                    edge = np.zeros(len(parts) + 1, np.int64)
                    for k in range(64):
                        at = places[(masks >> k) & 1 == 1] + k
                        np.add.at(edge, at, 1)
                        np.add.at(edge, at + window, -1)
                    stays = np.cumsum(edge[:-1]) == 0
                    gone = len(parts) - int(stays.sum())
                    kept.append(b" ".join([parts[i] for i in np.flatnonzero(stays)]))
                else:
                    kept.append(b" ".join(parts))
                n_words.append(len(parts))
                n_removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document (doc_id, n_words, n_removed, text) without passages that occur elsewhere.

    A word goes if a window of ``window`` words that covers it starts anywhere else in the corpus,
    the same document included. ``text`` holds the words left, joined by one space. Windows are
    judged on the input. Null and empty texts have no words; a text shorter than a window
    stays whole; repeated rows count as copies of each other; an empty table gives an empty one.
    """
    if not MINIMISER < window <= MINIMISER + 60:
        raise ValueError(f"window must have {MINIMISER + 1} to {MINIMISER + 60} words")
    rows = documents(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    runs = saved(rows.mapInArrow(_runs(window), f"minimiser long, run long, doc_id {kind}, text_key long, place long"), "runs")
    shared = saved(runs.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1").select("minimiser"), "minimisers")
    runs = saved(runs.join(shared, "minimiser", "left_semi"), "shared-runs")

    different = saved(runs.groupBy("minimiser", "run").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "place")).alias("one")), "different-runs")
    mixed = saved(different.groupBy("minimiser").agg(F.count("*").alias("runs")).where("runs > 1"), "mixed-minimisers")
    ones = different.join(mixed, "minimiser").select("one.*", "minimiser", "run", (F.col("runs") >= CUT_FROM).alias("cut"))
    ones = ones.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("minimiser", "run", "place", "cut")).alias("runs"))
    packed = rows.join(ones, same(rows, ones, "doc_id", "text_key")).select(rows["text"], ones["runs"]).mapInArrow(
        _pack(window), "bucket long, minimiser long, run long, shift int, packed binary")
    packed = packed.withColumn("bucket", F.coalesce("bucket", F.xxhash64("packed")))
    some = packed.repartition("bucket").mapInArrow(_count(window), "minimiser long, run long, mask long")
    whole = different.where("n > 1").select("minimiser", "run", F.lit(-1).cast("long").alias("mask"))
    marks = saved(some.union(whole).groupBy("minimiser", "run").agg(F.bit_or("mask").alias("mask")), "repeated-windows")

    # A run marked as a whole has as many windows as the low bits of its place tell.
    hits = runs.join(marks, ["minimiser", "run"]).select(
        "doc_id", "text_key", "place", F.col("mask").bitwiseAND(F.expr("shiftleft(1L, int(pmod(place, 64)))") - 1).alias("mask"))
    hits = hits.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("place", "mask")).alias("runs"))
    return rows.join(hits, same(rows, hits, "doc_id", "text_key"), "left").select(
        rows["doc_id"], rows["text"], hits["runs"]).mapInArrow(_remove(window), f"doc_id {kind}, n_words long, n_removed long, text string")


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words cover, and a digest of the rest."""
    out = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
