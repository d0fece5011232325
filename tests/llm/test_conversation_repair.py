"""Repairs of conversations against a search of all edits, on turns made up here."""

from __future__ import annotations

import hashlib
import random

from joinkit.llm import conversation_repair
from joinkit.llm.conversation_repair import repair, repair_conversations

SYMBOLS = "suaoSUAO-"
KEPT = {"s": "s", "u": "su", "a": "ua"}


def sound(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return not roles or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def cheapest(turns: str) -> tuple[int, str]:
    """The cheapest edits among all, by trying them."""
    best = (4 * len(turns), "D" * len(turns))

    def go(i: int, cost: int, edits: str, roles: str) -> None:
        nonlocal best
        if cost > best[0] or not ("ua" * len(roles)).startswith(roles.removeprefix("s")):
            return
        if i == len(turns) and sound(roles):
            best = min(best, (cost, edits))
        for role in "ua":
            go(i, cost + 3, edits + "I", roles + role)
        if i == len(turns):
            return
        go(i + 1, cost + 4, edits + "D", roles)
        if turns[i] != "-":
            extra = 3 if turns[i].isupper() else 0
            go(i + 1, cost + extra, edits + "K", roles + turns[i].lower())
            for role in "ua":
                go(i + 1, cost + extra + 3, edits + "R", roles + role)

    go(0, 0, "", "")
    return best


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(4)
    for n in range(5):
        for _ in range(25):
            turns = "".join(rng.choice(SYMBOLS) for _ in range(n))
            assert repair(turns) == cheapest(turns), turns


def test_pieces_do_not_change_the_edits(monkeypatch):
    rng = random.Random(5)
    cases = ["".join(rng.choice(SYMBOLS) for _ in range(rng.randrange(14))) for _ in range(200)]
    monkeypatch.setattr(conversation_repair, "PIECE", 20)
    whole = [repair(turns) for turns in cases]
    monkeypatch.setattr(conversation_repair, "PIECE", 3)
    assert [repair(turns) for turns in cases] == whole


def test_very_long_conversation():
    cost, edits = repair("ua" * 20_000 + "a")
    assert cost == 3 and edits.count("K") + edits.count("R") + edits.count("D") == 40_001


def test_conversations(spark):
    # Turns invented for the test.
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Yes?"),
        (2, 4, "user", "Why?"), (2, 4, "user", "Why?"), (2, 7, "assistant", "It is"), (2, 8, "system", " \n"),
        (3, None, None, None),
        (4, None, "user", "Ends in a dot.\t "), (4, 3, "tool", "x!"),
        (None, 1, "assistant", "é" * 50_000 + "."),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    turns = turns.selectExpr("*", "1 AS cost", "'x' AS symbol").repartition(3)
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    assert got[1][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[2][1:8] == (2, 1, 1, 1, 2, 11, "KDKD")
    assert got[2].roles == ["user", "assistant"] and got[2].texts == ["Why?", "It is"]
    assert got[2].sha256 == hashlib.sha256(b"user:Why?\nassistant:It is").hexdigest()
    assert got[3][1:8] == (0, 1, 0, 0, 0, 4, "D")
    assert got[3].sha256 == hashlib.sha256(b"").hexdigest()
    assert got[4][1:8] == (0, 0, 0, 0, 1, 3, "KR") and got[4].roles == ["user", "assistant"]
    assert got[None].audit == "IK" and got[None].texts == ["", "é" * 50_000 + "."]
    assert repair_conversations(turns.filter("false")).count() == 0
