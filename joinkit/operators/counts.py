"""Counts of identical rows, and the join-then-count of the legacy job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkit.operators.joins import distinct_row_salts, equi_join, suffixed_names
from joinkit.operators.validation import require_column, require_comparable_keys

_LEFT_CNT = "__left_cnt"
_RIGHT_CNT = "__right_cnt"


def row_counts(df: DataFrame, count_col: str = "cnt") -> DataFrame:
    """Each distinct row once, with ``count_col``, its number of occurrences (64-bit).

    Rows are grouped by every column, so NULL equals NULL.  Spark aggregates
    partially before the shuffle, so a row repeated millions of times reaches
    its reducer as one partial count per map task.  Empty input gives no rows.
    """
    if count_col in df.columns:
        raise ValueError(f"count column {count_col!r} already exists")
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_rows(df: DataFrame, count_col: str = "cnt", min_count: int = 2) -> DataFrame:
    """Distinct rows that occur at least ``min_count`` times, with their counts."""
    return row_counts(df, count_col).filter(F.col(count_col) >= min_count)


# Copies of a row that are made at once, as one array could not hold those of a row repeated very often.
COPIES = 10_000


def repeat_rows(counts: DataFrame, count_col: str = "cnt") -> DataFrame:
    """The rows that ``row_counts`` counted: each as often as its count says, without the count."""
    rows = [f"`{c}`" for c in counts.columns if c != count_col]
    # All counts go the same way, so that what they come from, often a join, is read or made only once.
    counted = counts.filter(F.col(count_col) > 0)
    blocks = counted.withColumn("__block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count_col) - 1) / COPIES))))
    left_over = F.least(F.lit(COPIES), F.col(count_col) - F.col("__block") * COPIES).cast("int")
    return blocks.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), left_over))).select(*rows)


def join_count(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffix: str = "_right",
    count_col: str = "cnt",
    null_as: str | None = None,
    strategy: str | None = None,
    split_hot_keys: bool = False,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner join on ``on``, then one row per distinct joined row with its multiplicity.

    A joined row is the left row, then the right row without the key, so two
    joined rows are equal exactly when their left rows and their right rows
    are.  Each side is therefore counted first, and the distinct rows are
    joined: ``cnt`` is the left row's count times the right row's count.  This
    removes duplicates before the key shuffle, leaves no aggregate after the
    join (whose rows can far outnumber the inputs), and lets adaptive
    execution split a hot key's partition, which a count keyed on the join
    partitioning would forbid.
    """
    require_column(left, on, "left relation")
    require_column(right, on, "right relation")
    require_comparable_keys(left, right, on)
    right_rest = [c for c in right.columns if c != on]
    right_out = suffixed_names(left.columns, right_rest, suffix)
    if count_col in left.columns or count_col in right_out:
        raise ValueError(f"count column {count_col!r} clashes with a joined column")

    if split_hot_keys and hot_keys is None and strategy is None:
        hot_keys = distinct_row_salts(left, right, on, null_as)
    left_counted = left.groupBy(*left.columns).agg(F.count(F.lit(1)).alias(_LEFT_CNT))
    right_counted = right.groupBy(*right.columns).agg(F.count(F.lit(1)).alias(_RIGHT_CNT))
    joined = equi_join(
        left_counted,
        right_counted,
        on,
        suffix=suffix,
        null_as=null_as,
        strategy=strategy,
        hot_keys=hot_keys,
        distinct_rows=True,
    )
    right_cnt_name = suffixed_names(left.columns + [_LEFT_CNT], right_rest + [_RIGHT_CNT], suffix)[-1]
    return joined.select(
        *left.columns,
        *right_out,
        (F.col(_LEFT_CNT) * F.col(right_cnt_name)).alias(count_col),
    )
