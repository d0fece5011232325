"""Physical layout promises: keys wholly in one partition or bucket, and sorted within it."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from joinkit.operators.partitioning import hash_partition
from joinkit.plans.relations import TAGGED_UNION_SQL
from joinkit.sources.tables import read_table


def _utf8(s):
    return (s or "").encode("utf-8")


def test_hash_partition_sorted_and_whole(spark, sf_dir):
    parts = hash_partition(read_table(spark, sf_dir, "rel_r"), "foobar", 12)
    assert parts.rdd.getNumPartitions() == 12
    rows = parts.select(F.spark_partition_id().alias("p"), "foobar").collect()
    where = defaultdict(set)
    last = {}
    for p, k in rows:
        where[k].add(p)
        if p in last:
            prev = last[p]
            assert prev is None or (k is not None and _utf8(prev) <= _utf8(k))
        last[p] = k
    assert all(len(ps) == 1 for ps in where.values())


def test_clustered_bucket_files_hold_one_bucket_each(spark, sf_dir):
    from joinkit.operators.partitioning import bucket_of_file, write_bucketed
    from joinkit.session import run_dir, unique_table_name

    table = write_bucketed(
        read_table(spark, sf_dir, "rel_r"), unique_table_name("clustered"), "foobar", 4, run_dir(spark, "clustered"), cluster_files=2
    )
    stored = spark.table(table).select(F.input_file_name().alias("f"), bucket_of_file().alias("b"), "foobar")
    files = stored.groupBy("f").agg(F.countDistinct("b").alias("nb")).collect()
    assert len(files) <= 8 and all(r.nb == 1 for r in files)
    assert stored.groupBy("foobar").agg(F.countDistinct("b").alias("nb")).filter("nb > 1").count() == 0


def test_bucket_files_follow_in_key_order(spark, sf_dir):
    from joinkit.operators.partitioning import bucket_of_file, write_bucketed
    from joinkit.session import run_dir, unique_table_name

    rows = read_table(spark, sf_dir, "rel_r").repartition(6)
    table = write_bucketed(rows, unique_table_name("ordered"), "foobar", 16, run_dir(spark, "ordered"))
    stored = spark.table(table).select(
        bucket_of_file().alias("b"), F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), "foobar"
    ).collect()
    assert len(stored) == rows.count()
    assert len({r.f for r in stored}) <= 16 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = defaultdict(list)
    for r in sorted(stored, key=lambda r: (r.f, r.i)):
        buckets[r.b].append((r.foobar is not None, _utf8(r.foobar)))
    assert all(keys == sorted(keys) for keys in buckets.values())
