"""The legacy job's bucket numbers, checked against a direct implementation of its hash."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from joinkit.functions.legacy_hash import legacy_bucket
from joinkit.plans import keys
from tests.oracle import duck


def direct_bucket(key: str, n: int) -> int:
    h = 1
    for b in key.encode("utf-8"):
        signed = b - 256 if b >= 128 else b
        h = (31 * h + signed) & 0xFFFFFFFF
    return (h & 0x7FFFFFFF) % n


def test_documented_examples(spark):
    df = spark.createDataFrame([("1",), ("2",)], "k string")
    assert [r.b for r in df.select(legacy_bucket("k", 8).alias("b")).collect()] == [0, 1]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30), st.integers(min_value=1, max_value=1 << 20))
def test_bucket_matches_direct_hash(spark, keys_list, n):
    df = spark.createDataFrame([(k,) for k in keys_list], "k string")
    got = [r.b for r in df.select(legacy_bucket("k", n).alias("b")).collect()]
    assert got == [direct_bucket(k, n) for k in keys_list]


def _key_loads(sf_dir):
    con = duck(sf_dir)
    rows = con.sql(
        "SELECT coalesce(foobar, '') AS k, sum(l) AS l, sum(r) AS r FROM ("
        " SELECT foobar, 1 AS l, 0 AS r FROM rel_r UNION ALL SELECT foobar, 0, 1 FROM rel_s) GROUP BY 1"
    ).fetchall()
    return {k: (int(l), int(r)) for k, l, r in rows}


def test_bucket_pair_sizes_and_numbers(spark, sf_dir):
    loads = _key_loads(sf_dir)
    per_bucket = defaultdict(lambda: [0, 0, 0])
    for k, (l, r) in loads.items():
        b = per_bucket[direct_bucket(k, 8)]
        b[0] += l
        b[1] += r
        b[2] += l * r
    got = {r.bucket: (r.left_rows, r.right_rows, r.pairs) for r in keys.bucket_pair_sizes(spark, sf_dir).collect()}
    assert got == {b: tuple(per_bucket[b]) for b in range(8)}
    numbers = {r.foobar: (r.bucket, r.left_rows, r.right_rows) for r in keys.legacy_bucket_numbers(spark, sf_dir).collect()}
    assert numbers == {k: (direct_bucket(k, 8), l, r) for k, (l, r) in loads.items()}


def test_min_bucket_count(spark, sf_dir):
    loads = _key_loads(sf_dir)
    total = sum(l + r for l, r in loads.values())
    budget = max(l + r for l, r in loads.values()) + math.ceil(total / 100)
    expected = (None, None)
    for p in range(21):
        n = 1 << p
        per = defaultdict(int)
        for k, (l, r) in loads.items():
            per[direct_bucket(k, n)] += l + r
        if max(per.values()) <= budget:
            expected = (n, max(per.values()))
            break
    row = keys.min_bucket_count(spark, sf_dir).first()
    assert (row.n_buckets, row.max_load, row.budget) == (*expected, budget)
