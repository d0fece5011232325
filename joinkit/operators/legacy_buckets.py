"""Bucket loads under the legacy job's hash partitioning.

The legacy job sends every row to reducer ``bucket(key, N)`` (see
``joinkit.functions.legacy_hash``).  These operators size that layout from
per-key counts: which keys share a bucket, how loaded each bucket pair is,
and how many buckets keep every pair within a memory budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkit.functions.legacy_hash import legacy_bucket, legacy_hash
from joinkit.functions.text import as_text
from joinkit.operators.validation import require_column


def empty_key_counts(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """(key, left_rows, right_rows) per distinct key text of either side, NULL read as the empty text."""
    require_column(left, on)
    require_column(right, on)
    lk = left.groupBy(as_text(on).alias("key")).agg(F.count(F.lit(1)).alias("left_rows"))
    rk = right.groupBy(as_text(on).alias("key")).agg(F.count(F.lit(1)).alias("right_rows"))
    return lk.join(rk, "key", "full_outer").select(
        "key",
        F.coalesce("left_rows", F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce("right_rows", F.lit(0)).cast("bigint").alias("right_rows"),
    )


def legacy_bucket_numbers(left: DataFrame, right: DataFrame, on: str, n: int) -> DataFrame:
    """Per distinct key: its bucket among ``n`` in the legacy layout, and its rows on each side."""
    keys = empty_key_counts(left, right, on)
    return keys.select(F.col("key").alias(on), legacy_bucket("key", n).alias("bucket"), "left_rows", "right_rows")


def bucket_pair_sizes(left: DataFrame, right: DataFrame, on: str, n: int) -> DataFrame:
    """Per bucket 0..n-1, empty ones included: left_rows, right_rows and pairs, the joined rows it yields."""
    keys = empty_key_counts(left, right, on)
    loads = keys.groupBy(legacy_bucket("key", n).alias("bucket")).agg(
        F.sum("left_rows").alias("left_rows"),
        F.sum("right_rows").alias("right_rows"),
        F.sum(F.col("left_rows") * F.col("right_rows")).alias("pairs"),
    )
    buckets = left.sparkSession.range(n).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(loads, "bucket", "left").select(
        "bucket",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("left_rows", "right_rows", "pairs")],
    )


def min_bucket_count(left: DataFrame, right: DataFrame, on: str, max_power: int = 20, slack_divisor: int = 100) -> DataFrame:
    """The smallest N = 2^i (i <= ``max_power``) whose largest bucket load fits the budget.

    A bucket's load is its left rows plus its right rows.  The budget is the
    largest single key's load plus ceil(all rows / ``slack_divisor``).  For a
    power of two the bucket is the low bits of the hash, so loads are summed
    once per bucket at the largest N and folded down from there.
    """
    keys = empty_key_counts(left, right, on).select(
        legacy_hash("key").bitwiseAND(F.lit((1 << 31) - 1)).alias("h"),
        (F.col("left_rows") + F.col("right_rows")).alias("load"),
    )
    finest = keys.groupBy(F.col("h").bitwiseAND(F.lit((1 << max_power) - 1)).alias("b")).agg(F.sum("load").alias("load"))
    powers = F.explode(F.sequence(F.lit(0), F.lit(max_power))).alias("p")
    per_n = (
        finest.select("b", "load", powers)
        .groupBy("p", F.col("b").bitwiseAND(F.expr("shiftleft(1, p)") - 1).alias("bucket"))
        .agg(F.sum("load").alias("load"))
        .groupBy("p")
        .agg(F.max("load").alias("max_load"))
    )
    budget = keys.agg(
        (F.coalesce(F.max("load"), F.lit(0)) + F.ceil(F.coalesce(F.sum("load"), F.lit(0)) / slack_divisor))
        .cast("bigint")
        .alias("budget")
    ).scalar()
    fitting = per_n.filter(F.col("max_load") <= budget)
    return fitting.agg(F.min_by(F.struct("p", "max_load"), "p").alias("best")).select(
        F.expr("shiftleft(1, best.p)").cast("int").alias("n_buckets"),
        F.col("best.max_load").cast("bigint").alias("max_load"),
        budget.alias("budget"),
    )
