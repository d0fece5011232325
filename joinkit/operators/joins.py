"""Inner equi-joins on one named column.

The result holds the left columns in order, then the right columns except the
key.  Right names that clash with a left name get a suffix until unique.  The
join is declared with ``DataFrame.join`` so Catalyst picks the strategy: a
broadcast hash join when adaptive execution measures one side under the
broadcast threshold, otherwise a sort-merge join whose skewed partitions
adaptive execution splits at run time.  Keys whose output alone would swamp a
task, which partition sizes do not reveal, are split by salting on request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.operators.validation import require_column, require_comparable_keys

_STRATEGIES = {None: None, "merge": "merge", "shuffle_hash": "shuffle_hash", "broadcast": "broadcast"}


def suffixed_names(left_names: list[str], right_names: list[str], suffix: str = "_right") -> list[str]:
    """Output names for right columns: a name clashing with an earlier one gets ``suffix`` until unique."""
    taken = set(left_names)
    out = []
    for name in right_names:
        new = name
        while new in taken:
            new = new + suffix
        taken.add(new)
        out.append(new)
    return out


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffix: str = "_right",
    null_safe: bool = False,
    null_as: str | None = None,
    strategy: str | None = None,
    split_hot_keys: bool = False,
    hot_keys: DataFrame | None = None,
    distinct_rows: bool = False,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on the column ``on``, one row per matching pair.

    Keys match exactly: text keys compare byte for byte, so case, spaces,
    leading zeros and Unicode matter.  NULL keys follow SQL and never match,
    unless ``null_safe`` (NULL matches NULL) or ``null_as`` (NULL reads as
    that value on both sides, and the left key is output as it) is given.
    ``strategy`` is a join hint: ``"merge"`` or ``"shuffle_hash"``;
    ``"broadcast"`` is for a right side whose size the caller has checked.
    Without a hint Catalyst decides from measured sizes.

    ``split_hot_keys`` spreads the pairs of keys whose output would swamp one
    task over several tasks (see ``hot_key_salts``); the rows are the same.
    ``hot_keys`` passes a salt table computed once for several joins of the
    same relations; any salt counts give the same rows.  A row's salt must be
    the same if its task is rerun after a lost executor: with
    ``distinct_rows`` (no side holds a row twice) it is a hash of the row;
    otherwise a seeded random number, which repeats exactly when the rows
    come straight from a scan, as they do for stored relations.
    """
    require_column(left, on, "left relation")
    require_column(right, on, "right relation")
    require_comparable_keys(left, right, on)
    if strategy not in _STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}")

    lhs, rhs = left.alias("__l"), right.alias("__r")
    lkey, rkey = F.col(f"__l.`{on}`"), F.col(f"__r.`{on}`")
    if null_as is not None:
        lkey, rkey = F.coalesce(lkey, F.lit(null_as)), F.coalesce(rkey, F.lit(null_as))
    cond: Column = lkey.eqNullSafe(rkey) if null_safe else lkey == rkey
    if (split_hot_keys or hot_keys is not None) and strategy is None:
        salts = F.broadcast(hot_keys if hot_keys is not None else hot_key_salts(left, right, on, null_as))
        # Partitioned explicitly by (key, salt): adaptive execution sizes a shuffle by its input, which would
        # merge the salted partitions back into a few tasks when the join's output far exceeds its input.
        parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_l = _with_salt(left, salts, on, null_as, split_side=True, by_content=distinct_rows)
        salted_r = _with_salt(right, salts, on, null_as, split_side=False, by_content=distinct_rows)
        lhs = salted_l.repartition(parts, _key_expr(on, null_as), F.col("__salt")).alias("__l")
        rhs = salted_r.repartition(parts, _key_expr(on, null_as), F.col("__salt")).alias("__r")
        cond = cond & (F.col("__l.__salt") == F.col("__r.__salt"))
    if strategy is not None:
        rhs = rhs.hint(_STRATEGIES[strategy])
    joined = lhs.join(rhs, cond, "inner")

    right_rest = [c for c in right.columns if c != on]
    right_out = suffixed_names(left.columns, right_rest, suffix)
    left_cols = [
        (lkey if (c == on and null_as is not None) else F.col(f"__l.`{c}`")).alias(c) for c in left.columns
    ]
    right_cols = [F.col(f"__r.`{c}`").alias(n) for c, n in zip(right_rest, right_out)]
    return joined.select(*left_cols, *right_cols)


# A key is hot when its load is more than this part of a task's fair share of the join.
HOT_SHARE = 4


def hot_key_salts(left: DataFrame, right: DataFrame, on: str, null_as: str | None = None) -> DataFrame:
    """(key, n_salts, split_left) for every key whose load exceeds one task's share.

    A key's load is its rows on both sides plus the pairs they make, so a key
    that fills one side without any partner on the other counts as well.  The
    share is the join's total load over ``HOT_SHARE`` times the shuffle
    partitions, so at most that many keys qualify and the result is small
    enough to broadcast whatever the data size.  A hot key's load is spread
    over n_salts tasks: rows of its larger side are dealt at random among them
    (``split_left`` tells which side), rows of its smaller side are copied to
    each.  NULL keys, which only NULL-matching joins use, are a key like others.
    """
    def key_of(df: DataFrame) -> Column:
        k = F.col(f"`{on}`")
        return F.coalesce(k, F.lit(null_as)) if null_as is not None else k

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rows = left.select(key_of(left).alias("__k"), one.alias("__l"), none.alias("__r")).union(
        right.select(key_of(right).alias("__k"), none, one)
    )
    sizes = rows.groupBy("__k").agg(F.sum("__l").alias("__nl"), F.sum("__r").alias("__nr"))
    sizes = sizes.withColumn("__load", F.col("__nl") + F.col("__nr") + F.col("__nl") * F.col("__nr"))
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = sizes.agg(F.coalesce(F.sum("__load"), F.lit(0))).scalar() / F.lit(HOT_SHARE * parts)
    return sizes.filter(F.col("__load") > share).select(
        "__k",
        F.least(F.ceil(F.col("__load") / share), F.greatest("__nl", "__nr")).cast("int").alias("__n"),
        (F.col("__nl") >= F.col("__nr")).alias("__split_left"),
    )


def distinct_row_salts(left: DataFrame, right: DataFrame, on: str, null_as: str | None = None) -> DataFrame:
    """``hot_key_salts`` for the distinct rows of both relations, told apart by a hash, so that no whole row is shuffled."""
    def short(df: DataFrame) -> DataFrame:
        key = F.col(f"`{on}`")
        return df.select(key, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("__row_hash")).distinct().select(key)

    return hot_key_salts(short(left), short(right), on, null_as)


def _key_expr(on: str, null_as: str | None) -> Column:
    k = F.col(f"`{on}`")
    return F.coalesce(k, F.lit(null_as)) if null_as is not None else k


def salted_sides(left: DataFrame, right: DataFrame, on: str, hot_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both relations with ``__salt``, so that rows match where key and salt do and no hot key stays in one piece.

    Neither relation may hold a row twice.  ``hot_keys`` is their salt table.
    """
    salts = F.broadcast(hot_keys)
    return tuple(_with_salt(df, salts, on, None, split_side=first, by_content=True) for df, first in ((left, True), (right, False)))


# Seed of the random salts: fixed, so a rerun task over the same rows deals them out the same way.
SALT_SEED = 20240101


def _with_salt(
    df: DataFrame, salts: DataFrame, on: str, null_as: str | None, split_side: bool, by_content: bool = False
) -> DataFrame:
    """``df`` with ``__salt``: one salt per row on a hot key's split side, every salt on its copied side."""
    k = F.col(on)
    key = F.coalesce(k, F.lit(null_as)) if null_as is not None else k
    tagged = df.join(salts, key.eqNullSafe(F.col("__k")), "left")
    split_here = F.col("__split_left") if split_side else ~F.col("__split_left")
    if by_content:
        dealt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("__n").cast("bigint")).cast("int")
    else:
        dealt = F.floor(F.rand(SALT_SEED) * F.col("__n")).cast("int")
    choice = F.when(F.col("__n").isNull(), F.array(F.lit(0))).when(split_here, F.array(dealt)).otherwise(
        F.sequence(F.lit(0), F.col("__n") - 1)
    )
    return tagged.select(*[F.col(f"`{c}`") for c in df.columns], F.explode(choice).alias("__salt"))


def bucketed_join(
    spark: SparkSession,
    left_table: str,
    right_table: str,
    on: str,
    suffix: str = "_right",
    split_hot_keys: bool = False,
) -> DataFrame:
    """Join two catalog tables stored with the same bucketing on ``on``.

    Both tables are read with ``spark.table`` so that their bucket metadata
    reaches the planner, and the join is pinned to a sort-merge join: it reads
    bucket i of each side together and exchanges neither side, whatever the
    tables' sizes.

    A bucket cannot be split, so a key holding a large share of the rows makes
    its bucket's task that large.  With ``split_hot_keys`` such keys (see
    ``hot_key_salts``) are taken out of both tables by a broadcast anti-join,
    which keeps the bucket layout, so the other keys still join bucket by
    bucket without an exchange; only the hot keys' rows are shuffled, through
    the salted join, and the two results are concatenated.
    """
    left, right = spark.table(left_table), spark.table(right_table)
    if not split_hot_keys:
        return equi_join(left, right, on, suffix=suffix, strategy="merge")
    salts = hot_key_salts(left, right, on)
    hot = F.broadcast(salts.select(F.col("__k").alias("__hot")))

    def keys(df: DataFrame, how: str) -> DataFrame:
        # An explicit condition keeps the table's column order (a USING join would move the key first).
        return df.join(hot, df[on] == hot["__hot"], how)

    cold = equi_join(keys(left, "left_anti"), keys(right, "left_anti"), on, suffix=suffix, strategy="merge")
    warm = equi_join(keys(left, "left_semi"), keys(right, "left_semi"), on, suffix=suffix, hot_keys=salts)
    return cold.unionByName(warm)


# Folders by key of a table for bucketed_hash_join: each bucket is joined in as many tasks.
PARTS = 8
PART = "__part"


def with_part(df: DataFrame, on: str, parts: int = PARTS) -> DataFrame:
    """``df`` with ``__part``, a number below ``parts`` by a hash of the key that is not the buckets' own."""
    return df.withColumn(PART, F.pmod(F.xxhash64(F.col(f"`{on}`")), F.lit(parts)).cast("int"))


def bucketed_hash_join(spark: SparkSession, left_table: str, right_table: str, on: str, buckets: int, suffix: str = "_right", parts: int = PARTS) -> DataFrame:
    """Join two tables stored in ``buckets`` buckets by ``on`` with a folder for each ``__part`` (see ``with_part``).

    Like ``bucketed_join`` it reads bucket i of both tables together and exchanges
    neither.  A task takes one part of a bucket: it holds the part's right rows in a
    hash table and passes the left ones by.  No side is sorted, so a key with very
    many left rows takes no memory.  The right table should be the one whose keys are
    less frequent.
    """
    left, right = spark.table(left_table), spark.table(right_table)
    joined = [
        equi_join(*(df.filter(F.col(PART) == part).drop(PART) for df in (left, right)), on, suffix=suffix, strategy="shuffle_hash")
        # Changes no partition, but keeps the union from giving all parts of a bucket to one task.
        .coalesce(buckets)
        for part in range(parts)
    ]
    return reduce(DataFrame.union, joined)
