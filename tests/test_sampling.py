"""Samples of a join: rows come from the join, in the right number and from all over it."""

from __future__ import annotations

from collections import Counter

import pytest

from joinkit.operators.joins import equi_join
from joinkit.operators.sampling import sample_join
from joinkit.plans import relations


@pytest.fixture(scope="module")
def sides(spark):
    keys = ["hot"] * 900 + ["b", "b", "alone", None]
    left = spark.createDataFrame(list(enumerate(keys)), "v int, k string").repartition(3)
    right = spark.createDataFrame([(k, i) for i, k in enumerate(["hot"] * 400 + ["b", "b", "other", None])], "k string, v int")
    return left, right


def test_whole_join(sides):
    got = Counter(tuple(r) for r in sample_join(*sides, "k", 1.0).collect())
    assert got == Counter(tuple(r) for r in equi_join(*sides, "k").collect())


def test_sample_is_uniform(sides):
    pairs, fraction = 900 * 400 + 4, 0.05
    rows = sample_join(*sides, "k", fraction).collect()
    assert len(rows) == len({(r.v, r.v_right) for r in rows})
    assert abs(len(rows) - fraction * pairs) <= 5 * (fraction * pairs) ** 0.5
    # Any block of left and right rows gets its part.
    block = sum(r.v < 450 and r.v_right >= 200 for r in rows)
    assert abs(block - fraction * pairs / 4) <= 5 * (fraction * pairs / 4) ** 0.5
    assert {(r.v, r.v_right) for r in rows} != {(r.v, r.v_right) for r in sample_join(*sides, "k", fraction, seed=5).collect()}


def test_foobar_sample(spark, sf_dir):
    joined = Counter(tuple(r) for r in relations.equi_join_on_foobar(spark, sf_dir).collect())
    sample = Counter(tuple(r) for r in relations.sample_joined_rows(spark, sf_dir).collect())
    expected = joined.total() / 100
    assert not sample - joined and abs(sample.total() - expected) <= 5 * expected**0.5 + 1


def test_rows_without_a_draw_are_dropped_before_the_shuffle(spark):
    left, right = spark.range(20_000).selectExpr("id % 5000 AS k", "id AS v"), spark.range(5000).selectExpr("id AS k", "id AS w")
    sampled = sample_join(left, right, "k", 0.01)
    assert abs(sampled.count() - 200) <= 5 * 200**0.5
    # Only drawn left rows are read for the last join.
    assert "drawn" in "".join(sampled.inputFiles()) and sampled.columns == ["k", "v", "w"]
