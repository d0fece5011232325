"""Estimates and samples checked against exact answers computed by DuckDB."""

from __future__ import annotations

import math

from joinkit.plans import keys, relations
from tests.oracle import duck


def test_distinct_keys_within_five_percent(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.sql(
        "SELECT 'R', count(DISTINCT foobar) FROM rel_r UNION ALL SELECT 'S', count(DISTINCT foobar) FROM rel_s"
    ).fetchall())
    rows = dict(con.sql("SELECT 'R', count(*) FROM rel_r UNION ALL SELECT 'S', count(*) FROM rel_s").fetchall())
    got = {r.side: r for r in keys.approx_distinct_keys(spark, sf_dir).collect()}
    assert set(got) == {"R", "S"}
    for side in ("R", "S"):
        assert abs(got[side].est_keys - exact[side]) <= 0.05 * exact[side]
        assert got[side].rows == rows[side]


def test_distinct_rows_within_five_percent(spark, sf_dir):
    con = duck(sf_dir)
    exact = con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM rel_r)").fetchall()[0][0]
    row = keys.approx_distinct_rows(spark, sf_dir).first()
    assert abs(row.est_distinct_rows - exact) <= 0.05 * exact
    assert row.rows == con.sql("SELECT count(*) FROM rel_r").fetchall()[0][0]


def test_heavy_keys_report_the_right_keys(spark, sf_dir):
    con = duck(sf_dir)
    n = con.sql("SELECT count(*) FROM rel_r").fetchall()[0][0]
    true = dict(con.sql("SELECT foobar, count(*) FROM rel_r WHERE foobar IS NOT NULL GROUP BY 1").fetchall())
    got = {r.foobar: r.est_rows for r in keys.approx_heavy_keys(spark, sf_dir).collect()}
    for k, c in true.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - true[k]) <= 0.001 * n


def test_join_size_within_ten_percent(spark, sf_dir):
    con = duck(sf_dir)
    j = con.sql("SELECT count(*) FROM rel_r r JOIN rel_s s ON r.foobar = s.foobar").fetchall()[0][0]
    row = keys.approx_join_size(spark, sf_dir).first()
    assert abs(row.est_joined_rows - j) <= 0.1 * j


def test_quantile_positions(spark, sf_dir):
    con = duck(sf_dir)
    counts = sorted(c for (c,) in con.sql("SELECT count(*) FROM rel_r WHERE foobar IS NOT NULL GROUP BY foobar").fetchall())
    k = len(counts)
    row = keys.approx_rows_per_key_quantiles(spark, sf_dir).first()
    for p, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
        lo = next(i for i, c in enumerate(counts) if c == v)
        hi = max(i for i, c in enumerate(counts) if c == v)
        target = p * k
        assert lo - 0.01 * k <= target <= hi + 1 + 0.01 * k


def test_sample_is_a_uniform_subset_of_the_join(spark, sf_dir):
    con = duck(sf_dir)
    joined = con.sql(relations.EQUI_JOIN_ON_FOOBAR_SQL).fetchall()
    from collections import Counter

    population = Counter(joined)
    sample = Counter(tuple(r) for r in relations.sample_joined_rows(spark, sf_dir).collect())
    assert not (sample - population)
    j = len(joined)
    assert abs(sum(sample.values()) - 0.01 * j) <= 5 * math.sqrt(0.01 * j) + 1
