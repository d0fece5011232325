"""Properties of the join and the count on random small relations."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from joinkit import equi_join, join_count, row_counts, write_bucketed
from joinkit.operators.joins import bucketed_join
from joinkit.session import run_dir, unique_table_name

keys = st.sampled_from(["a", "b", "c", "", " a", "A", "é", None])
values = st.sampled_from(["x", "y", "z,w", '"q"', "", None])
relation = st.lists(st.tuples(keys, values), max_size=25)


def frame(spark, rows, value_name):
    return spark.createDataFrame(rows, f"k string, {value_name} string")


@settings(max_examples=15, deadline=None)
@given(relation, relation)
def test_join_size_and_counts(spark, left_rows, right_rows):
    left, right = frame(spark, left_rows, "v"), frame(spark, right_rows, "w")
    lk = Counter(k for k, _ in left_rows if k is not None)
    rk = Counter(k for k, _ in right_rows if k is not None)
    expected_size = sum(n * rk[k] for k, n in lk.items())
    expected = Counter()
    for lk_, lv in left_rows:
        for rk_, rw in right_rows:
            if lk_ is not None and lk_ == rk_:
                expected[(lk_, lv, rw)] += 1
    for kwargs in ({}, {"strategy": "merge"}, {"strategy": "shuffle_hash"}, {"split_hot_keys": True}):
        joined = equi_join(left, right, "k", **kwargs)
        assert Counter(tuple(r) for r in joined.collect()) == expected
    counted = {tuple(r[:-1]): r[-1] for r in join_count(left, right, "k").collect()}
    assert counted == dict(expected)
    assert sum(counted.values()) == expected_size
    assert {tuple(r[:-1]): r[-1] for r in row_counts(left).collect()} == dict(Counter(left_rows))


@settings(max_examples=5, deadline=None)
@given(relation, relation, st.sampled_from([1, 3, 8]))
def test_bucket_count_does_not_change_the_join(spark, left_rows, right_rows, n):
    left, right = frame(spark, left_rows, "v"), frame(spark, right_rows, "w")
    base = run_dir(spark, "prop_buckets")
    lt = write_bucketed(left, unique_table_name("l"), "k", n, f"{base}/l")
    rt = write_bucketed(right, unique_table_name("r"), "k", n, f"{base}/r")
    plain = Counter(tuple(r) for r in equi_join(left, right, "k").collect())
    assert Counter(tuple(r) for r in bucketed_join(spark, lt, rt, "k").collect()) == plain


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["h", "h", "h", "a", "b", "c", "d"]), min_size=1, max_size=300), st.integers(1, 40))
def test_hot_key_table_stays_within_its_broadcast_bound(spark, left_keys, right_copies):
    from joinkit.operators import joins

    left = spark.createDataFrame([(k, str(i)) for i, k in enumerate(left_keys)], "k string, v string")
    right = spark.createDataFrame([(k, str(i)) for k in "habcd" for i in range(right_copies)], "k string, w string")
    salts = joins.hot_key_salts(left, right, "k").collect()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(salts) <= joins.HOT_SHARE * parts
    table = spark.createDataFrame(salts, "__k string, __n int, __split_left boolean")
    got = Counter(tuple(r) for r in equi_join(left, right, "k", hot_keys=table).collect())
    assert got == Counter(tuple(r) for r in equi_join(left, right, "k").collect())


def test_input_order_does_not_change_results(spark, small_dir):
    from pyspark.sql import functions as F

    from joinkit.sources.tables import read_table

    r, s = read_table(spark, small_dir, "rel_r"), read_table(spark, small_dir, "rel_s")
    shuffled_r = r.orderBy(F.rand(3)).repartition(5)
    shuffled_s = s.orderBy(F.rand(4)).repartition(3)
    a = Counter(tuple(x) for x in join_count(r, s, "foobar", split_hot_keys=True).collect())
    b = Counter(tuple(x) for x in join_count(shuffled_r, shuffled_s, "foobar").collect())
    assert a == b
