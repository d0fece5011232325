"""The staged program: outputs written, stages reused or redone on a rerun, results stable."""

from __future__ import annotations

import re

from joinkit.operators.counts import COPIES, join_count, repeat_rows
from joinkit.session import run_dir


def sample(spark):
    # Small made-up relations with a repeated row, an empty key and a NULL field.
    left = spark.createDataFrame(
        [("1", "a", "k1"), ("1", "a", "k1"), ("2", None, "k2"), ("3", "c", None)], "id string, v string, key string"
    )
    right = spark.createDataFrame(
        [("k1", "x"), ("k1", "y"), ("", "z"), ("k3", "w")], "key string, w string"
    )
    return left, right


def test_rows_are_shuffled_whole_once_for_counting(spark):
    """The search for hot keys works on hashes of rows, not on a second shuffle of all columns."""
    left = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "k string, own string")
    right = spark.createDataFrame([("a", "z"), ("a", "z")], "k string, other string")
    counts = join_count(left, right, "k", split_hot_keys=True)
    plan = counts._jdf.queryExecution().sparkPlan().toString() + counts._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"Exchange hashpartitioning\(k#\d+, own#\d+.*plan_id=(\d+)", plan))) == 1
    assert sorted(counts.collect()) == [("a", "x", "z", 2), ("a", "y", "z", 2)]


def test_repeated_rows_are_made_in_one_pass(spark):
    # Made-up counts: none, unknown, single, few, and more than one array of copies holds; rows with NULL and empty fields.
    often = {("zero", "x"): 0, ("unknown", "x"): None, (None, "x"): 1, ("", None): 2, ("full", "x"): COPIES, ("more", "x"): 2 * COPIES + 1}
    path = run_dir(spark, "repeated")
    spark.createDataFrame([(*row, n) for row, n in often.items()], "a string, b string, cnt bigint").write.parquet(path)
    rows = repeat_rows(spark.read.parquet(path))
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {(r.a, r.b): r["count"] for r in rows.groupBy("a", "b").count().collect()} == {row: n for row, n in often.items() if n}
