"""Conversation repair against a search through all repairs. All turns are made up and damaged on purpose."""

import random
import re
from functools import lru_cache

from clinspark.llm.conversations import BLANK, DUPLICATE, TRUNCATED, align, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string, rows int"


def _search(initials: str, faulty: tuple) -> tuple:
    """Try every edit at every turn, up to two inserted turns in a row."""
    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple:
        found = [(0, "")] if i == len(initials) and last in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        step = lambda cost, edit, rest: found.append((cost + rest[0], edit + rest[1]))
        if inserted < 2:
            for role in follows.replace("s", ""):
                step(2, "I", best(i, role, inserted + 1))
        if i < len(initials):
            step(3, "D", best(i + 1, last, 0))
            if faulty[i] not in (BLANK, DUPLICATE):
                for role in follows:
                    if role == initials[i]:
                        step(faulty[i] == TRUNCATED, "K", best(i + 1, role, 0))
                    elif role != "s":
                        step(2 + (faulty[i] == TRUNCATED), "R", best(i + 1, role, 0))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_equals_search():
    rnd = random.Random(13)
    for _ in range(3000):
        n = rnd.randint(0, 9)
        initials = "".join(rnd.choice("uuuaaas x") for _ in range(n))
        faulty = [rnd.choice([0, 0, 0, 0, BLANK, DUPLICATE, TRUNCATED]) for _ in range(n)]
        assert align(initials, faulty) == _search(initials, tuple(faulty)), (initials, faulty)


def test_long_conversation_keeps_what_is_right():
    initials = "s" + "ua" * 150 + "u" + "ua" * 100
    cost, audit = align(initials, [0] * len(initials))
    assert cost == 2 and len(audit) == len(initials) + 1 and set(audit) == {"K", "I"}


def test_repair(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "user", "and then"), (2, None, None, None),
        (3, 5, "tool", ""), (3, 6, "user", " \n"), (None, 1, "user", "Who?"), (None, 2, "assistant", "x" * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "y", 7) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert (got[1].cost, got[1].audit, got[1].roles, got[1].gaps, got[1].illegal) == (0, "KKK", ["system", "user", "assistant"], 0, 0)
    two = got[2]
    # The empty turn and the repetition go, and the truncated turn becomes the answer.
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (3, 1, 1, 1, 3)
    assert (two.cost, two.audit, list(zip(two.roles, two.texts))) == (9, "DKDR", [("user", "One."), ("assistant", "and then")])
    assert (got[3].cost, got[3].audit, got[3].roles, got[3].blank) == (6, "DD", [], 2)
    assert got[None].audit == "KK" and len(got[None].texts[1]) == 100_001
    assert repair_conversations(turns.limit(0)).count() == 0


def test_many_conversations_stay_apart(spark):
    rnd = random.Random(3)
    rows = [(i, t, rnd.choice(["user", "assistant"]), f"{t}.", "", 0) for i in range(200) for t in range(rnd.randint(1, 6))]
    rnd.shuffle(rows)
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 200 and all(re.fullmatch("(ua)*", "".join(x[0] for x in r.roles)) for r in got)
