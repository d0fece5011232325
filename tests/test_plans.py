"""Physical plans: shuffles where they are needed, none where buckets make them needless, pruned scans."""

from __future__ import annotations

from collections import Counter

from joinkit import equi_join, join_count, key_by, write_bucketed
from joinkit.operators.joins import PARTS, bucketed_join
from joinkit.plans import relations
from joinkit.session import run_dir, unique_table_name
from joinkit.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_bucketed_join_has_no_exchange(spark, sf_dir):
    r, s = read_table(spark, sf_dir, "rel_r"), read_table(spark, sf_dir, "rel_s")
    base = run_dir(spark, "plan_buckets")
    lt = write_bucketed(r, unique_table_name("r"), "foobar", 4, f"{base}/r")
    rt = write_bucketed(s, unique_table_name("s"), "foobar", 4, f"{base}/s")
    plan = plan_of(bucketed_join(spark, lt, rt, "foobar"))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_hints_pick_the_join(spark, sf_dir):
    r, s = read_table(spark, sf_dir, "rel_r"), read_table(spark, sf_dir, "rel_s")
    assert "ShuffledHashJoin" in plan_of(equi_join(r, s, "foobar", strategy="shuffle_hash"))
    assert "SortMergeJoin" in plan_of(equi_join(r, s, "foobar", strategy="merge"))


def test_join_count_shuffles_each_side_twice_and_no_more(spark, sf_dir):
    try:
        no_broadcast(spark)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        r, s = read_table(spark, sf_dir, "rel_r"), read_table(spark, sf_dir, "rel_s")
        plan = plan_of(join_count(r, s, "foobar"))
        assert plan.count("Exchange hashpartitioning") == 4
        assert plan.count("HashAggregate") == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scans_read_only_needed_columns(spark, sf_dir):
    r = read_table(spark, sf_dir, "rel_r")
    plan = plan_of(key_by(r, "foobar").select("join_key"))
    assert "ReadSchema: struct<foobar:string>" in plan
    plan = plan_of(equi_join(r.select("id", "foobar"), r.select("foobar", "rank"), "foobar"))
    assert "PushedFilters: [IsNotNull(foobar)]" in plan


def test_bucketed_join_with_hot_keys_keeps_buckets_for_the_rest(spark):
    from pyspark.sql import functions as F

    base = run_dir(spark, "plan_hot_buckets")
    # Made-up relations: key "h" is hot on both sides, the other keys are plain.
    left = spark.range(4000).select(
        F.when(F.col("id") < 3000, F.lit("h")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id").cast("string").alias("v"),
    )
    right = spark.range(300).select(
        F.when(F.col("id") < 100, F.lit("h")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id").cast("string").alias("w"),
    )
    lt = write_bucketed(left, unique_table_name("hl"), "k", 4, f"{base}/l")
    rt = write_bucketed(right, unique_table_name("hr"), "k", 4, f"{base}/r")
    split = bucketed_join(spark, lt, rt, "k", split_hot_keys=True)
    plain = bucketed_join(spark, lt, rt, "k")
    assert Counter(tuple(r) for r in split.collect()) == Counter(tuple(r) for r in plain.collect())
    assert split.count() == 3000 * 100 + plain.filter("k != 'h'").count()
    assert "SortMergeJoin" in plan_of(split)


def test_no_task_gets_all_of_a_hot_key(spark):
    """A key hot on both sides, and one that fills a side without any partner, are dealt over several tasks."""
    from pyspark.sql import functions as F

    from joinkit.operators.joins import _with_salt, hot_key_salts

    # Made-up relations: "both" joins many rows to many, "alone" has no partner.
    key = F.when(F.col("id") < 2000, "both").when(F.col("id") < 30_000, "alone").otherwise((F.col("id") % 97).cast("string"))
    left = spark.range(40_000).select(key.alias("k"), "id")
    right = spark.range(300).select(F.when(F.col("id") < 20, "both").otherwise((F.col("id") % 97).cast("string")).alias("k"), "id")
    salts = hot_key_salts(left, right, "k")
    assert {"both", "alone"} <= {r["__k"] for r in salts.collect()}
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = _with_salt(left, salts, "k", None, split_side=True).groupBy("k", "__salt").count()
    assert dealt.agg(F.max("count")).first()[0] < 2 * 40_000 / parts


def test_bucketed_join_of_stored_relations_sorts_nothing(spark, sf_dir):
    joined = relations.bucketed_join_foobar(spark, sf_dir)
    plan = plan_of(joined)
    assert "ShuffledHashJoin" in plan and "Exchange" not in plan and "Sort" not in plan
    # A task for each part of a bucket.
    assert joined.rdd.getNumPartitions() == 16 * PARTS
