"""Edge cases of the join, the count and the CSV reader, on small relations built here."""

from __future__ import annotations

import os

import pytest

from joinkit import equi_join, join_count, row_counts, write_bucketed
from joinkit.operators.joins import bucketed_join
from joinkit.session import run_dir, unique_table_name


def kv(spark, keys):
    """A (k, v) table whose v values all differ."""
    return spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(keys)], "k string, v string")


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def local_dir(spark, name):
    return run_dir(spark, name).replace("file:", "", 1)


def test_field_equal_to_key_is_kept(spark):
    left = spark.createDataFrame([("7",)], "k string")
    right = spark.createDataFrame([("7", "7", "x"), ("x", "7", "7")], "a string, k string, b string")
    got = sorted(tuple(r) for r in equi_join(left, right, "k").collect())
    assert got == sorted([("7", "7", "x"), ("7", "x", "7")])
    assert equi_join(left, right, "k").columns == ["k", "a", "b"]


@pytest.mark.parametrize(
    "left_keys, right_keys, rows",
    [
        (["b", "b"], ["a", "b", "c"], 2),
        (["b", "c"], ["a", "b", "c", "c", "d"], 3),
        (["a"], ["a"], 1),
        (["1", "01", " 1"], ["1"], 1),
    ],
)
def test_all_pairs_are_emitted(spark, left_keys, right_keys, rows):
    for strategy in (None, "merge", "shuffle_hash"):
        assert equi_join(kv(spark, left_keys), kv(spark, right_keys), "k", strategy=strategy).count() == rows
    assert equi_join(kv(spark, left_keys), kv(spark, right_keys), "k", split_hot_keys=True).count() == rows


def test_self_join_tells_sides_apart_by_position(spark):
    t = kv(spark, ["a", "a", "b"])
    out = equi_join(t, t, "k")
    assert out.columns == ["k", "v", "v_right"]
    assert out.count() == 5


def test_unpaired_buckets_and_empty_side(spark):
    n = 8
    base = run_dir(spark, "unpaired")
    lt = write_bucketed(kv(spark, ["a", "b", "c", "d"]), unique_table_name("l"), "k", n, f"{base}/l")
    rt = write_bucketed(kv(spark, ["a"]), unique_table_name("r"), "k", n, f"{base}/r")
    assert bucketed_join(spark, lt, rt, "k").count() == 1
    empty = spark.createDataFrame([], "k string, v string")
    out = equi_join(kv(spark, ["a"]), empty, "k")
    assert out.count() == 0 and out.columns == ["k", "v", "v_right"]


def test_key_only_right_side(spark):
    right = spark.createDataFrame([("a",), ("a",)], "k string")
    out = equi_join(kv(spark, ["a"]), right, "k")
    assert out.columns == ["k", "v"] and out.count() == 2


def test_non_ascii_keys(spark):
    keys = ["é", "～", "\U0001F600"]
    assert equi_join(kv(spark, keys), kv(spark, keys), "k").count() == 3


def test_null_keys(spark):
    left = spark.createDataFrame([(None, "x")], "k string, v string")
    right = spark.createDataFrame([(None, "y")], "k string, v string")
    assert equi_join(left, right, "k").count() == 0
    assert equi_join(left, right, "k", null_safe=True).count() == 1
    assert equi_join(left, right, "k", null_as="").collect()[0]["k"] == ""


def test_missing_or_wrong_case_key(spark):
    with pytest.raises(ValueError):
        equi_join(kv(spark, ["a"]), kv(spark, ["a"]), "K")
    with pytest.raises(ValueError):
        join_count(kv(spark, ["a"]), kv(spark, ["a"]), "missing")


def test_text_key_against_numeric_key_is_rejected(spark):
    nums = spark.createDataFrame([(1, "x")], "k int, v string")
    with pytest.raises(ValueError):
        equi_join(kv(spark, ["1"]), nums, "k")


def test_duplicate_rows_multiply_counts(spark):
    left = spark.createDataFrame([("a", "x")] * 2, "k string, v string")
    right = spark.createDataFrame([("a", "y")] * 3, "k string, w string")
    rows = join_count(left, right, "k").collect()
    assert [(r.k, r.v, r.w, r.cnt) for r in rows] == [("a", "x", "y", 6)]


def test_delimiters_in_data_stay_separate_groups(spark):
    df = spark.createDataFrame([("a,b", "c"), ("a", "b,c")], "x string, y string")
    assert row_counts(df).count() == 2


def test_text_order(spark):
    from joinkit.operators.partitioning import hash_partition

    df = spark.createDataFrame([("2",), ("10",), ("1",)], "k string")
    assert [r.k for r in hash_partition(df, "k", 1).collect()] == ["1", "10", "2"]
