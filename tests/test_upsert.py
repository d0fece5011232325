"""Day-by-day merges of counts: adding to existing rows, inserting new ones, and idempotent reruns."""

from __future__ import annotations

from joinkit.plans.upsert import latest_version, merge_counts, merged_counts
from joinkit.session import run_dir

COLS = ["a", "b"]


def test_merge_adds_inserts_and_ignores_counted_files(spark):
    table = run_dir(spark, "t_upsert")
    day1 = spark.createDataFrame([("f1", "x", "1"), ("f1", "x", "1"), ("f2", "y", None)], "file_name string, a string, b string")
    day2 = spark.createDataFrame([("f3", "x", "1"), ("f3", "z", "")], "file_name string, a string, b string")
    files1 = day1.select("file_name").distinct()
    files2 = day2.select("file_name").distinct()
    assert merge_counts(spark, table, day1, files1, COLS) == 0
    assert merge_counts(spark, table, day2, files2, COLS) == 1
    assert merge_counts(spark, table, day2, files2, COLS) == 1
    assert latest_version(spark, table) == 1
    got = {(r.a, r.b): r.cnt for r in merged_counts(spark, table, COLS).collect()}
    assert got == {("x", "1"): 3, ("y", None): 1, ("z", ""): 1}
