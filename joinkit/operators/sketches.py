"""Bounded-memory summaries of a relation's keys and rows, for planning a join.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's percentile sketch, and heavy keys use Misra-Gries summaries built per
partition with pandas and merged by a Spark aggregation.  Each reads its input
once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from joinkit.operators.validation import require_column
from joinkit.session import checkpoint_root


def approx_distinct_keys(df: DataFrame, on: str, rsd: float = 0.01) -> DataFrame:
    """One row: est_keys, the estimated distinct non-null values of ``on``, and rows, the exact row count."""
    require_column(df, on)
    return df.agg(
        F.approx_count_distinct(on, rsd).cast("bigint").alias("est_keys"),
        F.count(F.lit(1)).alias("rows"),
    )


def row_identity(df: DataFrame) -> Column:
    """One value per distinct row, NULL equal to NULL and different from every text.

    Each field carries a NULL flag, so a row's hash does not depend on where
    its NULLs sit.
    """
    parts = []
    for c in df.columns:
        parts.extend([F.col(c).isNull(), F.col(c)])
    return F.struct(*parts)


def approx_distinct_rows(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: est_distinct_rows over all columns, and rows, the exact row count."""
    return df.agg(
        F.approx_count_distinct(row_identity(df), rsd).cast("bigint").alias("est_distinct_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def rows_per_key_quantiles(df: DataFrame, on: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Quantiles of the per-key row counts (NULL keys left out), one column per probability."""
    require_column(df, on)
    per_key = df.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("n"))
    q = per_key.agg(F.percentile_approx("n", list(probs), accuracy).alias("q"))
    names = [f"q{round(p * 100)}" for p in probs]
    return q.select(*[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


_SUMMARY_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("cnt", LongType(), False),
        StructField("is_total", BooleanType(), False),
    ]
)


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary with at most ``counters`` keys, plus the partition's row count.

    Each batch's exact key counts are merged into the summary; whenever it
    holds more than ``counters`` keys, the (counters+1)-th largest count is
    subtracted from all and keys at zero or below are dropped.  A key's count
    is then under-estimated by at most rows / (counters + 1).
    """

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            batch = pdf["key"].dropna().value_counts()
            summary = summary.add(batch, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"key": summary.index.astype(object), "cnt": summary.values.astype("int64"), "is_total": False})
        yield pd.concat([out, pd.DataFrame({"key": [None], "cnt": [total], "is_total": [True]})], ignore_index=True)

    return summarize


def heavy_keys(df: DataFrame, on: str, support: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys of ``on`` holding at least ``support`` of all rows, with estimated row counts.

    One pass builds a Misra-Gries summary per partition; summing them per key
    gives an under-estimate off by at most rows / (counters + 1).  A key is
    reported when its estimate reaches three quarters of the support, so
    every key at ``support`` is reported, none under half of it is, and each
    estimate is within rows / (counters + 1) of the truth.
    """
    require_column(df, on)
    checkpoint_root(df.sparkSession)
    summaries = (
        df.select(F.col(on).cast("string").alias("key"))
        .mapInPandas(_misra_gries(counters), _SUMMARY_SCHEMA)
        .checkpoint(eager=True)
    )
    rows = summaries.filter("is_total").agg(F.sum("cnt")).scalar()
    estimates = summaries.filter(~F.col("is_total")).groupBy("key").agg(F.sum("cnt").alias("est_rows"))
    return estimates.filter(F.col("est_rows") >= F.lit(0.75 * support) * rows).select(
        F.col("key").alias(on), F.col("est_rows").cast("bigint").alias("est_rows")
    )


def approx_join_size(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """One row: est_joined_rows, with the exact left_rows and right_rows.

    The join size is the sum over keys of left rows times right rows.  It is
    computed from per-key counts, one row per key and side after partial
    aggregation, so no joined row is ever produced.
    """
    require_column(left, on)
    require_column(right, on)
    lk = left.groupBy(F.col(on).alias("__k")).agg(F.count(F.lit(1)).alias("l"))
    rk = right.groupBy(F.col(on).alias("__k")).agg(F.count(F.lit(1)).alias("r"))
    sizes = lk.join(rk, "__k", "full_outer")
    return sizes.agg(
        F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0)).cast("bigint").alias("est_joined_rows"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_rows"),
    )
