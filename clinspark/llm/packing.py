"""Pack documents into token sequences of a fixed size with little waste.

Best-fit packing is planned on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, whatever the size of the corpus. The plan says which
places the first, second, third ... piece of each length takes. Pieces find their place by their rank
within their length, which needs only counts per task.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.llm import words as W
from clinspark.llm.scratch import saved

# Bytes of text that are encoded at a time, and words whose ids a Python worker remembers at most.
_BLOCK, _REMEMBERED = 8 << 20, 500_000

# How byte-level tokenizers split text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Ids:
    """Token ids of many texts at once.

    A byte-level tokenizer never merges across the white space before a word, so each word is
    encoded once, together with that space, and its ids are put wherever it occurs. Texts with special
    tokens, or with further kinds of white space at the end of a word, are encoded whole.
    """

    def __init__(self, path: str, end: int):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # In the file, bytes that print stand for themselves and the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in t): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.reset()

    def reset(self) -> None:
        self.place: dict[int, int] = {}
        self.pool, self.start, self.size, self.open = np.array([self.end], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64), np.zeros(1, bool)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        ids = [self.words.encode_ordinary(w) for w in words]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        self.place.update(zip(hashes, range(len(self.size), len(self.size) + len(ids))))
        self.start = np.append(self.start, len(self.pool) + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.open = np.append(self.open, [w[-1:].isspace() for w in words])
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum())))

    def texts(self, block: W.Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each with the end id, and the number of ids of each text."""
        if len(self.place) > _REMEMBERED:
            self.reset()
        docs = len(block.offsets) - 1
        # A unit goes from the end of a word to the end of the next; white space after the last word is one more.
        full = block.offsets[1:][np.diff(block.offsets) > 0]
        ends = np.sort(np.append(block.end, full[~W.NOT_SPACE[block.data[full - 1]]]))
        begins = np.append(0, ends[:-1])
        row = np.searchsorted(block.offsets, begins, "right") - 1
        unique, first, unit = np.unique(W.text_hashes(block.data, begins, ends), return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.place]
        if new:
            raw = block.data.tobytes()
            at = first[new]
            self._learn([keys[i] for i in new], [raw[a:b].decode() for a, b in zip(begins[at].tolist(), ends[at].tolist())])
        units = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))[unit]
        wrong = row[:-1][self.open[units[:-1]] & (row[1:] == row[:-1])]

        closed = np.cumsum(np.bincount(row, minlength=docs))
        units = np.insert(units, closed, 0)
        size = self.size[units]
        total = np.append(0, np.cumsum(size))
        flat = self.pool[np.repeat(self.start[units] - total[:-1], size) + np.arange(total[-1])]
        lengths = np.diff(np.append(0, total[closed + np.arange(1, docs + 1)]))
        text = lambda i: block.data[block.offsets[i]:block.offsets[i + 1]].tobytes()
        if self.special:
            raw = block.data.tobytes()
            if any(s.encode() in raw for s in self.special):
                wrong = np.append(wrong, [i for i in range(docs) if any(s.encode() in text(i) for s in self.special)])
        if len(wrong):
            parts = np.split(flat, np.cumsum(lengths)[:-1])
            for i in np.unique(wrong).astype(int):
                parts[i] = np.array(self.tokenizer.encode(text(i).decode(), add_special_tokens=False).ids + [self.end], np.uint32)
            flat, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        return flat, lengths


_LOADED: dict[tuple, _Ids] = {}


def _pieces(path: str, end: int, size: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path, end) not in _LOADED:
            _LOADED[path, end] = _Ids(path, end)
        ids, task, seen = _LOADED[path, end], TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for block in W.blocks(batch["text"], size=_BLOCK):
                part = batch.slice(block.first_row, len(block.offsets) - 1)
                flat, lengths = ids.texts(block)
                count = -(-lengths // size)
                row = np.repeat(np.arange(len(lengths)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = lengths - (count - 1) * size
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
                length = np.where(piece == 0, first[row], size)
                begin = (np.cumsum(lengths) - lengths)[row] + start
                rank = np.empty(len(row), np.int64)
                for i, n in enumerate(length.tolist()):
                    rank[i] = seen[n]
                    seen[n] += 1
                flat = flat.astype("<u4")
                crc = [zlib.crc32(flat[b:b + n]) for b, n in zip(begin.tolist(), length.tolist())]
                columns = [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                           pa.array(crc, pa.int64()), pa.array(np.full(len(row), task), pa.int32()), pa.array(rank)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(flat)), pa.int32()), pa.array(flat.view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, for all pieces of a length at once.

    Returns steps (length, first rank, first sequence, offset, pieces per sequence): from that rank on, pieces
    of that length fill sequence after sequence, so many in each.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    free: list[int] = []
    steps, sequences = [], 0

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                insort(free, left)
            room.setdefault(left, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            i = bisect_left(free, length)
            if i < len(free):
                left = free[i]
                first, n = room[left].pop()
                if not room[left]:
                    del room[left], free[i]
            else:
                left, first, n = size, sequences, -(-todo // (size // length))
                sequences += n
            each = min(left // length, todo)
            used = min(n, todo // each)
            steps.append((length, rank, first, size - left, each))
            put(left - each * length, first, used)
            put(left, first + used, n - used)
            rank += used * each
            todo -= used * each
    return steps


def _place(steps: list[tuple[int, int, int, int, int]]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(sorted(steps), np.int64)
        key = table[:, 0] * 2**48 + table[:, 1] if len(table) else table
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, sequence, offset, each = table[np.searchsorted(key, length * 2**48 + rank, "right") - 1].T if len(table) else np.zeros((5, 0), np.int64)
            sequence = sequence + (rank - first) // np.maximum(each, 1)
            offset = offset + (rank - first) % np.maximum(each, 1) * length
            out = batch.drop_columns(["task", "rank"])
            yield out.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return place


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``size`` tokens.

    Columns: doc_id, piece, start (ids of the document before the piece), length, ids_crc32, the piece's
    ``ids`` if asked for, sequence_id and offset. ``tokenizer`` is the file of a byte-level tokenizer;
    ``end_id`` closes each document. Only documents longer than a sequence are cut: the first piece takes
    what is over, the others fill a sequence each. Null and empty texts are the end id alone. Repeated
    rows are packed as often as they occur. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    ids = ", ids array<int>" if with_ids else ""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = saved(rows.mapInArrow(_pieces(tokenizer, end_id, size, with_ids), f"{columns}, task int, rank long{ids}"), "pieces")
    per_task = saved(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    # At most one row per length.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    offsets = saved(per_task.select("task", "length", before.alias("before")), "ranks")
    ranked = pieces.join(offsets, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return ranked.select(*names, "task", "rank").mapInArrow(_place(plan(counts, size)), f"{columns}{ids}, sequence_id long, offset long")


def pack_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
