"""Repair the turn structure of chat conversations with the fewest changes.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns are aligned with this pattern as strings are in edit distance (Wagner and Fischer): a table holds the least cost of
matching the last turns with the last roles of the pattern. As the pattern alternates, one table serves all its
lengths. Only a band around the diagonal is filled: once some repair is known, cells whose distance from the diagonal
alone costs more can't be part of a cheaper one (Ukkonen). Each length that reaches the least cost is
traced back to its list of edits, and the first list in ASCII order is taken.

Spark brings the turns of each conversation together; a conversation is one training example, and one task aligns it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
ROLES = ("assistant", "user")
GRAMMATICAL = {"su", "ua", "au"}
_FAR = 1 << 60
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each turn (role, text): blank, a repetition of an earlier turn, cut off before its end, or 0."""
    seen, out = set(), []
    for turn in turns:
        last = _LAST.search(turn[1])
        out.append(BLANK if not last else DUPLICATE if turn in seen else 0 if last[1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return out


class _Table:
    """Least costs of matching the turns from ``i`` on with the last ``k`` roles, where ``plain`` has no system
    turn and ``led`` starts with one. Cells more than the band off the diagonal are left out."""

    def __init__(self, initials: str, faulty: list[int], most: int):
        self.initials, self.faulty = initials, faulty
        # One place more below the diagonal, as a system turn isn't counted in ``k``.
        self.n, self.fewer, self.more = len(initials), most // DELETE + 1, most // INSERT
        self.plain, self.led = [[] for _ in range(self.n + 1)], [[] for _ in range(self.n + 1)]
        for i in range(self.n, -1, -1):
            low, high = self._ends(i)
            plain, led = self.plain[i], self.led[i]
            for k in range(low, high + 1):
                cost = 0 if i == self.n and k == 0 else min(self._plain_edits(i, k, plain[-1] if k > low else _FAR).values())
                plain.append(cost)
                led.append(min(self._led_edits(i, k).values(), default=_FAR))

    def _ends(self, i: int) -> tuple[int, int]:
        return max(0, self.n - i - self.fewer), self.n - i + self.more

    def _at(self, table: list, i: int, k: int) -> int:
        low, high = self._ends(i)
        return table[i][k - low] if low <= k <= high else _FAR

    def _stays(self, i: int) -> int:
        """Cost of a turn that isn't deleted."""
        return {0: 0, TRUNCATED: 1}.get(self.faulty[i], _FAR)

    def _plain_edits(self, i: int, k: int, inserted: int | None = None) -> dict[str, int]:
        """Cost of each edit that may come first."""
        out = {"D": DELETE + self._at(self.plain, i + 1, k)} if i < self.n else {}
        if k:
            out["I"] = INSERT + (self._at(self.plain, i, k - 1) if inserted is None else inserted)
            if i < self.n:
                same = self.initials[i] == ROLES[(k - 1) % 2][0]
                out["K" if same else "R"] = (KEEP if same else REROLE) + self._stays(i) + self._at(self.plain, i + 1, k - 1)
        return out

    def _led_edits(self, i: int, k: int) -> dict[str, int]:
        if i == self.n:
            return {}
        out = {"D": DELETE + self._at(self.led, i + 1, k)}
        if self.initials[i] == "s":
            out["K"] = KEEP + self._stays(i) + self._at(self.plain, i + 1, k)
        return out

    def ends(self) -> list[tuple[int, bool, int]]:
        """(cost, whether a system turn leads, further roles) of each feasible pattern."""
        low, high = self._ends(0)
        even = [k for k in range(low, high + 1) if k % 2 == 0]
        return [(self._at(self.plain, 0, k), False, k) for k in even] + [(self._at(self.led, 0, k), True, k) for k in even if k]

    def trace(self, led: bool, k: int) -> str:
        """The cheapest edits for one pattern, the first in ASCII order among equals."""
        i, out = 0, []
        while i < self.n or k:
            edits = self._led_edits(i, k) if led else self._plain_edits(i, k)
            least = min(edits.values())
            edit = min(e for e, cost in edits.items() if cost == least)
            out.append(edit)
            k -= edit in "IR" or (edit == "K" and not led)
            i += edit != "I"
            led = led and edit != "K"
        return "".join(out)


def align(initials: str, faulty: list[int]) -> tuple[int, str]:
    """The least cost of a repair, and its edits: Keep, Rerole, Delete and Insert by their initials.

    The search starts with a narrow band. What it finds is a repair, so its cost bounds the band of the next search,
    until no cell outside could be cheaper or equal.
    """
    most = DELETE
    while True:
        table = _Table(initials, faulty, most)
        ends = table.ends()
        cost = min(ends)[0]
        if cost <= most:
            return cost, min(table.trace(led, k) for c, led, k in ends if c == cost)
        most = min(cost, 2 * most, DELETE * len(initials))


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits; inserted turns have an empty text."""
    out, rest = [], iter(turns)
    for edit in audit:
        turn = next(rest) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            turn = ("assistant" if out and out[-1][0][:1] == "u" else "user", turn[1])
        out.append(turn)
    return out


def _gaps(numbers: list[int | None]) -> int:
    known = {x for x in numbers if x is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


_COLUMNS = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
            "audit": "string", "roles": "array<string>", "texts": "array<string>"}


def _repair(conv: object, rows: list[tuple[int | None, str, str]]) -> dict:
    turns = [row[1:] for row in rows]
    faulty, initials = faults(turns), "".join(role[:1] or " " for role, _ in turns)
    cost, audit = align(initials, faulty)
    after = repaired(turns, audit)
    return {"conv_id": conv, "gaps": _gaps([row[0] for row in rows]), "blank": faulty.count(BLANK), "duplicate": faulty.count(DUPLICATE),
            "truncated": faulty.count(TRUNCATED), "illegal": sum(a + b not in GRAMMATICAL for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "roles": [role for role, _ in after], "texts": [text for _, text in after]}


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: what is wrong with its turns, the cheapest edits that mend it, and the repaired turns.

    Columns: conv_id; ``gaps`` in the turn numbers; turns that are ``blank``, ``duplicate`` or ``truncated``; ``illegal``
    neighbours, which no well-formed conversation has; ``cost`` and ``audit`` of the edits; and ``roles`` and
    ``texts`` after them. Blank and duplicate turns are always deleted, and each truncated turn that stays adds 1.

    Turns are taken by number, null first, and equal numbers by role and text. A null role or text counts
    as empty, and so the turn as blank. Repeated rows are duplicates. Rows with a null conv_id form one conversation. Texts are taken
    whole, however long. An empty table gives no rows; other columns are ignored.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    schema = f"conv_id {kind}, " + ", ".join(f"{c} {t}" for c, t in _COLUMNS.items())
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair_sorted, schema)


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of a partition, whose turns lie together and in order."""
    schema, current, rows, done, size = None, None, [], [], 0

    def batch_of(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, schema=schema)

    for batch in batches:
        if schema is None:
            arrow = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(c, arrow[t]) for c, t in _COLUMNS.items()]])
        for conv, *row in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")]):
            if rows and conv != current:
                done.append(_repair(current, rows))
                size += sum(len(r[2]) for r in rows)
                rows = []
                if size > 1 << 22:
                    yield batch_of(done)
                    done, size = [], 0
            current = conv
            rows.append(tuple(row))
    if rows:
        done.append(_repair(current, rows))
    if done:
        yield batch_of(done)


def fingerprint(repaired: DataFrame) -> DataFrame:
    """Replace the repaired turns by ``repaired_sha256``, the hash of their lines ``role:text``."""
    lines = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit(":"), text)), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("roles", "texts")
