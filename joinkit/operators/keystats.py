"""Statistics of join keys, computed from per-key counts without joining any rows.

A relation of any size reduces to one row per distinct key after a partial
aggregation, so a key holding a third of all rows costs no more than any other.
Joins here pair per-key counts only, one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinkit.operators.validation import require_column


def key_counts(df: DataFrame, on: str, rows_col: str = "rows", keep_null: bool = False) -> DataFrame:
    """(key, rows): the number of rows per distinct value of ``on``; NULL left out unless ``keep_null``."""
    require_column(df, on)
    src = df if keep_null else df.filter(F.col(on).isNotNull())
    return src.groupBy(on).agg(F.count(F.lit(1)).alias(rows_col))


def join_size_by_key(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Per non-null key: left_rows, right_rows and pairs, the joined rows the key yields.

    Keys found on one side only appear with 0 for the other side.
    """
    lk = key_counts(left, on, "left_rows")
    rk = key_counts(right, on, "right_rows")
    j = lk.join(rk, on, "full_outer")
    l_rows = F.coalesce(F.col("left_rows"), F.lit(0)).cast("bigint")
    r_rows = F.coalesce(F.col("right_rows"), F.lit(0)).cast("bigint")
    return j.select(F.col(on), l_rows.alias("left_rows"), r_rows.alias("right_rows"), (l_rows * r_rows).alias("pairs"))


def join_size_total(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """One row: left_rows, right_rows, joined_rows, distinct_joined_rows, matched_left_rows, matched_right_rows.

    Two joined rows are equal exactly when their left rows and their right rows
    are, so the distinct joined rows of a key are its distinct left rows times
    its distinct right rows.
    """
    require_column(left, on)
    require_column(right, on)

    def per_key(df: DataFrame, tag: str) -> DataFrame:
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
        return distinct_rows.groupBy(F.col(on).alias("__k")).agg(
            F.sum("__c").alias(f"{tag}_rows"), F.count(F.lit(1)).alias(f"{tag}_distinct")
        )

    lk, rk = per_key(left, "l"), per_key(right, "r")
    j = lk.join(rk, lk["__k"] == rk["__k"], "full_outer")
    both = F.col("l_rows").isNotNull() & F.col("r_rows").isNotNull()

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return j.agg(
        total(F.col("l_rows")).alias("left_rows"),
        total(F.col("r_rows")).alias("right_rows"),
        total(F.col("l_rows") * F.col("r_rows")).alias("joined_rows"),
        total(F.col("l_distinct") * F.col("r_distinct")).alias("distinct_joined_rows"),
        total(F.when(both, F.col("l_rows"))).alias("matched_left_rows"),
        total(F.when(both, F.col("r_rows"))).alias("matched_right_rows"),
    )


def top_join_keys(left: DataFrame, right: DataFrame, on: str, k: int = 20) -> DataFrame:
    """The ``k`` keys yielding the most joined rows, ties by key text ascending, ranked from 1.

    Spark plans this as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition.
    """
    sizes = join_size_by_key(left, right, on)
    top = sizes.orderBy(F.col("pairs").desc(), F.col(on).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("pairs").desc(), F.col(on).asc())))
    return ranked.select(F.col("rank").cast("int"), on, "left_rows", "right_rows", "pairs")


def tag_sides(left: DataFrame, right: DataFrame, on: str, sides: tuple[str, str] = ("R", "S")) -> DataFrame:
    """(side, key) for every row of both relations."""
    return left.select(F.lit(sides[0]).alias("side"), F.col(on).alias("key")).unionByName(
        right.select(F.lit(sides[1]).alias("side"), F.col(on).alias("key"))
    )


def key_multiplicity_histogram(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Per side and multiplicity m: keys with exactly m rows, and rows = keys * m; NULL keys left out."""
    per_key = tag_sides(left, right, on).filter(F.col("key").isNotNull()).groupBy("side", "key").agg(
        F.count(F.lit(1)).alias("m")
    )
    return per_key.groupBy("side", F.col("m").alias("multiplicity")).agg(F.count(F.lit(1)).alias("keys")).select(
        "side", "multiplicity", "keys", (F.col("keys") * F.col("multiplicity")).alias("rows")
    )


def unmatched_rows_by_side(left: DataFrame, right: DataFrame, on: str, sides: tuple[str, str] = ("R", "S")) -> DataFrame:
    """Per side: rows, unmatched_rows (NULL key or key absent on the other side), unmatched_keys."""
    lk = key_counts(left, on, "l", keep_null=True).withColumnRenamed(on, "__k")
    rk = key_counts(right, on, "r", keep_null=True).withColumnRenamed(on, "__k2")
    j = lk.join(rk, lk["__k"] == rk["__k2"], "full_outer")
    l_alone = F.col("l").isNotNull() & F.col("r").isNull()
    r_alone = F.col("r").isNotNull() & F.col("l").isNull()

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    sums = j.agg(
        total(F.col("l")).alias("l_rows"),
        total(F.when(l_alone, F.col("l"))).alias("l_unmatched"),
        F.count(F.when(l_alone & F.col("__k").isNotNull(), F.lit(1))).alias("l_keys"),
        total(F.col("r")).alias("r_rows"),
        total(F.when(r_alone, F.col("r"))).alias("r_unmatched"),
        F.count(F.when(r_alone & F.col("__k2").isNotNull(), F.lit(1))).alias("r_keys"),
    )
    return sums.select(
        F.inline(
            F.array(
                F.struct(F.lit(sides[0]).alias("side"), F.col("l_rows").alias("rows"),
                         F.col("l_unmatched").alias("unmatched_rows"), F.col("l_keys").alias("unmatched_keys")),
                F.struct(F.lit(sides[1]).alias("side"), F.col("r_rows").alias("rows"),
                         F.col("r_unmatched").alias("unmatched_rows"), F.col("r_keys").alias("unmatched_keys")),
            )
        )
    )


def null_and_empty_keys(left: DataFrame, right: DataFrame, on: str, sides: tuple[str, str] = ("R", "S")) -> DataFrame:
    """Per side: rows whose key is NULL, the empty text, or non-empty and only U+0020 spaces."""

    def side_counts(df: DataFrame, side: str) -> DataFrame:
        k = F.col(on)
        return df.agg(
            F.count(F.when(k.isNull(), F.lit(1))).alias("null_keys"),
            F.count(F.when(k == "", F.lit(1))).alias("empty_keys"),
            F.count(F.when(k.rlike(r"^ +\z"), F.lit(1))).alias("blank_keys"),
        ).select(F.lit(side).alias("side"), "null_keys", "empty_keys", "blank_keys")

    return side_counts(left, sides[0]).unionByName(side_counts(right, sides[1]))


def normal_key(key: str | Column) -> Column:
    """A key without surrounding U+0020 spaces, then without leading '0's while more than one character remains."""
    c = F.col(key) if isinstance(key, str) else key
    return F.regexp_replace(F.regexp_replace(c, r"^ +| +\z", ""), "(?s)^0+(?=.)", "")


def near_miss_keys(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Normal forms spelled two or more ways across both sides, with the rows of all spellings."""
    spellings = join_size_by_key(left, right, on)
    return (
        spellings.groupBy(normal_key(on).alias("norm_key"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("left_rows").cast("bigint").alias("left_rows"),
            F.sum("right_rows").cast("bigint").alias("right_rows"),
        )
        .filter(F.col("spellings") >= 2)
    )
