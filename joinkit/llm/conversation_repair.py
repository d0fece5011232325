"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's and
an assistant's turn, or it is empty.  Edits keep, delete, insert or re-assign
turns.  The cheapest edits are found by iterative-deepening A*: a depth-first
search tries the edits in alphabetical order and gives up where the cost so far
plus the cost that the remaining turns need at least exceeds a bound; states that
failed with as much of the bound left are not entered again.  The bound then rises
to the smallest value that was over it, so the first complete path is the
cheapest, and of equally cheap ones the first in the alphabet.

The search sees one character for each turn.  A long conversation is searched in
pieces, from each state in which a piece can begin to each in which it can end,
and the cheapest chain of pieces is taken, so the effort grows in proportion to
the turns.  Results of pieces are remembered, as most conversations are alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE_COST = 4
INSERT_COST = 3
REROLE_COST = 3
TRUNCATED_COST = 3

# What the turns so far end in: nothing, a system turn, a user's turn or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The turn that an insertion or a new role gives in each state, and the state after it.
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# States after keeping a turn of the given role.
_KEPT = {
    (NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
_COMPLETE = (NOTHING, ASSISTANT)
_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LEGAL = {"su", "ua", "au"}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn as one character: its role's initial, in upper case if its text is cut off; other roles and turns that have to go.
OTHER, OTHER_TRUNCATED, REMOVED = "o", "O", "-"

#: Turns that are searched at once.
PIECE = 8

_NO_PATH = (1 << 62, "")


def _own_cost(turn: str) -> int:
    """What a turn costs whatever its surroundings."""
    return DELETE_COST if turn == REMOVED else TRUNCATED_COST if turn.isupper() else 0


def _reachable(state: int, end: int) -> bool:
    """Whether any edits can lead from one state to the other."""
    return end >= USER or state <= end


class _Outlook:
    """The least that the turns from each place on can cost.

    Each turn has its own cost.  Beyond that, each two neighbours whose roles may
    not follow each other need an edit, and one edit settles two of them at best.
    It costs at least as much as an insertion, or the difference between deleting a
    truncated turn and leaving it.
    """

    def __init__(self, turns: str, end: int):
        self._own, self._breaks, self._truncated, self._next = [0], [0], [0], [None]
        for turn in reversed(turns):
            stays, role, after = turn != REMOVED, turn.lower(), self._next[-1]
            self._own.append(self._own[-1] + _own_cost(turn))
            self._truncated.append(self._truncated[-1] + turn.isupper())
            follows = (_STATES.get(role) == end) if after is None else role + after in _LEGAL
            self._breaks.append(self._breaks[-1] + (stays and not follows))
            self._next.append(role if stays else after)
        for part in (self._own, self._breaks, self._truncated, self._next):
            part.reverse()
        self._end = end

    def __call__(self, place: int, state: int) -> int:
        role = self._next[place]
        fits = state == self._end if role is None else (state, role) in _KEPT
        edits = (self._breaks[place] + (not fits) + 1) // 2
        cheap = min(edits, self._truncated[place])
        return self._own[place] + cheap * (DELETE_COST - TRUNCATED_COST) + (edits - cheap) * INSERT_COST


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: str, start: int, end: int) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole) of ``turns`` that lead from one state to another."""
    outlook = _Outlook(turns, end)

    def search(place: int, state: int, left: int) -> str | None:
        """The first path within ``left``; notes by how little the bound was missed."""
        nonlocal missed
        if place == len(turns) and state == end:
            return ""
        if failed.get((place, state), -1) >= left:
            return None
        steps = [("I", place, _NEXT[state], INSERT_COST)]
        if place < len(turns):
            turn = turns[place]
            steps.insert(0, ("D", place + 1, state, DELETE_COST))
            if turn != REMOVED:
                extra = _own_cost(turn)
                if (state, turn.lower()) in _KEPT:
                    steps.append(("K", place + 1, _KEPT[state, turn.lower()], extra))
                steps.append(("R", place + 1, _NEXT[state], REROLE_COST + extra))
        for edit, then, after, cost in steps:
            if not _reachable(after, end):
                continue
            over = cost + outlook(then, after) - left
            if over > 0:
                missed = min(missed, over)
            elif (rest := search(then, after, left - cost)) is not None:
                return edit + rest
        failed[place, state] = left
        return None

    if not _reachable(start, end) or (start < end == SYSTEM and "s" not in turns.lower()):
        return _NO_PATH
    bound = outlook(0, start)
    while True:
        missed, failed = _NO_PATH[0], {}
        path = search(0, start, bound)
        if path is not None:
            return bound, path
        bound += missed


def repair(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a whole conversation sound."""
    best, settled = {NOTHING: (0, "")}, []
    for at in range(0, max(1, len(turns)), PIECE):
        piece = turns[at : at + PIECE]
        reached: dict[int, tuple[int, str]] = {}
        for state, (cost, edits) in best.items():
            for end in range(4) if at + PIECE < len(turns) else _COMPLETE:
                more, path = cheapest_edits(piece, state, end)
                if more < _NO_PATH[0]:
                    reached[end] = min(reached.get(end, _NO_PATH), (cost + more, edits + path))
        # What all chains have in common is settled, so no long strings are copied from piece to piece.
        common = commonprefix([edits for _, edits in reached.values()])
        settled.append(common)
        best = {state: (cost, edits[len(common) :]) for state, (cost, edits) in reached.items()}
    cost, edits = min(best[state] for state in _COMPLETE if state in best)
    return cost, "".join(settled) + edits


def repaired_turns(edits: str, turns: list[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    state, rest = NOTHING, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = _KEPT[state, role[:1]] if edit == "K" else _NEXT[state]
        yield (role if edit == "K" else _ROLES[state]), text


def _faults(turns: DataFrame) -> DataFrame:
    """Turns with what is wrong with each text, as far as the turn alone tells, and their role's initial."""
    # White space as in ASCII: the space and tab to carriage return.
    last = F.right(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return turns.select(
        "conv_id", "turn", "role", "text",
        (last == "").alias("blank"),
        (~last.isin(".", "!", "?")).alias("truncated"),
    )


_FIELDS = [
    *((name, pa.int64(), "bigint") for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string(), "string"),
    ("roles", pa.list_(pa.string()), "array<string>"),
    ("texts", pa.list_(pa.string()), "array<string>"),
    ("sha256", pa.string(), "string"),
]


class _Conversation:
    """What has been read of the conversation at hand."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.symbols = conv_id, [], []
        self.numbers: set[int] = set()
        self.seen: set[tuple[str, str]] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, blank: bool, truncated: bool) -> None:
        if turn is not None:
            self.numbers.add(turn)
        if self.turns and self.turns[-1][0][:1] + role[:1] not in _LEGAL:
            self.illegal += 1
        self.turns.append((role, text))
        symbol = role[:1] if role[:1] in ("s", "u", "a") else OTHER
        if blank:
            self.blank += 1
            symbol = REMOVED
        elif (role, text) in self.seen:
            self.duplicate += 1
            symbol = REMOVED
        elif truncated:
            self.truncated += 1
            symbol = symbol.upper()
        self.seen.add((role, text))
        self.symbols.append(symbol)

    def result(self, with_turns: bool) -> dict:
        cost, audit = repair("".join(self.symbols))
        kept = list(repaired_turns(audit, self.turns))
        gaps = max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
            "truncated": self.truncated, "illegal": self.illegal, "cost": cost, "audit": audit,
            "roles": [role for role, _ in kept] if with_turns else None,
            "texts": [text for _, text in kept] if with_turns else None,
            "sha256": hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest(),
        }


def _repair_sorted(with_turns: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns arrive in order, conversation by conversation, and go as soon as theirs is complete."""
        current = schema = None
        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *(field[:2] for field in _FIELDS)])
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.result(with_turns))
                    current = _Conversation(conv_id)
                current.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.result(with_turns)], schema)

    return run


def repair_conversations(turns: DataFrame, with_turns: bool = True) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are taken by number, those without one first, and
    equal numbers by role and text.  Counted are missing numbers (``gaps``),
    texts without a visible character (``blank``), turns whose role and text came
    before (``duplicate``), texts that do not end in ``.``, ``!`` or ``?``
    (``truncated``), each turn by the first that applies, and neighbours whose
    roles may not follow each other (``illegal``).  Blank and repeated turns have
    to be deleted.  ``audit`` holds the initials of the edits, ``cost`` their cost,
    ``roles`` and ``texts`` the repaired turns (NULL unless ``with_turns``) and
    ``sha256`` a digest of their lines ``role:text``.

    A NULL role or text counts as one space, and turns without ``conv_id`` are one
    conversation.  Other columns are ignored; an empty table gives an empty one.
    One task reads a conversation's turns in order, as its digest needs them so.
    """
    space = F.lit(" ")
    plain = _faults(turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")))
    ordered = plain.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    names = [f"conv_id {turns.schema['conv_id'].dataType.simpleString()}", *(f"{name} {kind}" for name, _, kind in _FIELDS)]
    return ordered.mapInArrow(_repair_sorted(with_turns), ", ".join(names))
