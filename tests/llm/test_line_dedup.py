"""Removal of repeated lines against plain Python, on texts made up here."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from joinkit.llm.line_dedup import LineSettings, cut_repeated_lines

SHARED = "This line is in Many documents."
PAIR = "A line that only two documents have."
TEXTS = [
    f"{SHARED}\nfirst\n", f"  {SHARED.upper()}\t\n{PAIR}\r\n{SHARED}", f"{PAIR}\nshort\n\nshort", SHARED, None, "", "\n", "short\nshort",
    f"é{'ü' * 18}\nx", f"é{'ü' * 18}", f"é{'ü' * 18}", f"é{'ü' * 19}", f"é{'ü' * 19}", f"é{'ü' * 19}\n\n{SHARED}\nlast",
    "\x0b" + "word " * 100_000 + "\nend", "word " * 100_000, "word " * 100_000, f"a{SHARED}", SHARED.replace(" ", "  ", 1),
]


def expected(rows, settings):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(key(line)) < settings.min_chars or len(holders[key(line)]) < settings.min_documents
            or max(holders[key(line)]) == (-1 if doc_id is None else doc_id)
        ]
        out[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


@pytest.mark.parametrize("settings", [LineSettings(), LineSettings(batches=7, runs=2), LineSettings(batches=1, min_documents=2)])
def test_equals_a_count_of_all_lines(spark, settings):
    rows = [*((i * 7 % 19, text) for i, text in enumerate(TEXTS)), (3, TEXTS[3]), (None, SHARED), (None, PAIR), (5, f"{PAIR}\n{SHARED}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS line", "2 AS last", "3 AS part", "4 AS n_lines").repartition(4)
    got = Counter(tuple(r) for r in cut_repeated_lines(docs, settings).collect())
    assert got == expected(rows, settings)


def test_no_documents(spark):
    assert cut_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
