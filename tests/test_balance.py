"""Joins divided among tasks: every pair once, and no task with more than its bound."""

from __future__ import annotations

import pytest
from joinkit.operators.joins import equi_join
from joinkit.plans import relations
from joinkit.sources.tables import read_table

# Left and right rows of each key.
CASES = {
    "one key on both sides": {"k": (300, 211)},
    "one key on one side": {"k": (5000, 1)},
    "hot and many small keys": {"hot": (400, 90), "wide": (2, 3000), **{f"k{i}": (i % 4, i % 3) for i in range(500)}},
    "frequent key without partner": {"alone": (3000, 0), "k": (3, 3), None: (50, 50)},
    "fewer pairs than tasks": {"a": (1, 2), "b": (1, 1)},
    "no pair": {"a": (2, 0), "b": (0, 2)},
}


def test_foobar_join(spark, sf_dir):
    got = {r.task: r.joined_rows for r in relations.hot_key_join_balance(spark, sf_dir).collect()}
    r, s = (read_table(spark, sf_dir, name) for name in ("rel_r", "rel_s"))
    pairs = equi_join(r, s, "foobar").count()
    assert sorted(got) == list(range(16)) and sum(got.values()) == pairs
    assert max(got.values()) <= 2 * pairs / 16 + 100
