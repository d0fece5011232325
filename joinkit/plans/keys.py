"""Jobs that profile the foobar join of R and S before it runs: sizes, skew, dirt and buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.operators import keystats, legacy_buckets, sketches
from joinkit.operators.joins import hot_key_salts
from joinkit.operators.keyed import tagged_union
from joinkit.plans.relations import KEY, relations
from joinkit.sources.tables import read_table

LEGACY_REDUCERS = 8


def join_size_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null foobar: R rows, S rows and the joined rows it yields."""
    r, s = relations(spark, tables_dir)
    return keystats.join_size_by_key(r, s, KEY)


_KEY_SIZES_SQL = """
SELECT coalesce(l.foobar, r.foobar) AS foobar, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows,
       coalesce(l.n, 0) * coalesce(r.n, 0) AS pairs
FROM (SELECT foobar, count(*) AS n FROM rel_r WHERE foobar IS NOT NULL GROUP BY foobar) l
FULL OUTER JOIN (SELECT foobar, count(*) AS n FROM rel_s WHERE foobar IS NOT NULL GROUP BY foobar) r
ON l.foobar = r.foobar
"""

JOIN_SIZE_BY_KEY_SQL = _KEY_SIZES_SQL


def join_size_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the foobar join: inputs, matched rows, joined rows, distinct joined rows."""
    r, s = relations(spark, tables_dir)
    return keystats.join_size_total(r, s, KEY)


JOIN_SIZE_TOTAL_SQL = """
WITH lk AS (SELECT foobar, count(*) AS n FROM rel_r GROUP BY foobar),
     rk AS (SELECT foobar, count(*) AS n FROM rel_s GROUP BY foobar),
     ld AS (SELECT foobar, count(*) AS d FROM (SELECT DISTINCT * FROM rel_r) GROUP BY foobar),
     rd AS (SELECT foobar, count(*) AS d FROM (SELECT DISTINCT * FROM rel_s) GROUP BY foobar)
SELECT (SELECT count(*) FROM rel_r) AS left_rows,
       (SELECT count(*) FROM rel_s) AS right_rows,
       (SELECT coalesce(sum(lk.n * rk.n), 0) FROM lk JOIN rk ON lk.foobar = rk.foobar) AS joined_rows,
       (SELECT coalesce(sum(ld.d * rd.d), 0) FROM ld JOIN rd ON ld.foobar = rd.foobar) AS distinct_joined_rows,
       (SELECT coalesce(sum(lk.n), 0) FROM lk WHERE foobar IN (SELECT foobar FROM rel_s)) AS matched_left_rows,
       (SELECT coalesce(sum(rk.n), 0) FROM rk WHERE foobar IN (SELECT foobar FROM rel_r)) AS matched_right_rows
"""


def top_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 foobar values yielding the most joined rows, to spot skew before a join."""
    r, s = relations(spark, tables_dir)
    return keystats.top_join_keys(r, s, KEY, 20)


TOP_JOIN_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, foobar ASC) AS INTEGER) AS rank, foobar, left_rows, right_rows, pairs
FROM ({_KEY_SIZES_SQL}) ORDER BY pairs DESC, foobar ASC LIMIT 20
"""


def key_counts_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per side and key after tagging R and S rows (NULL key as the empty text)."""
    r, s = relations(spark, tables_dir)
    return tagged_union(r, s, KEY).groupBy("side", "join_key").agg(F.count(F.lit(1)).alias("rows"))


KEY_COUNTS_BY_SIDE_SQL = """
SELECT 'R' AS side, coalesce(foobar, '') AS join_key, count(*) AS rows FROM rel_r GROUP BY 2
UNION ALL
SELECT 'S' AS side, coalesce(foobar, '') AS join_key, count(*) AS rows FROM rel_s GROUP BY 2
"""


def unmatched_rows_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side: rows, rows whose foobar finds no partner, and such keys."""
    r, s = relations(spark, tables_dir)
    return keystats.unmatched_rows_by_side(r, s, KEY)


UNMATCHED_ROWS_BY_SIDE_SQL = """
SELECT 'R' AS side, count(*) AS rows,
       count(*) FILTER (WHERE foobar IS NULL OR foobar NOT IN (SELECT foobar FROM rel_s WHERE foobar IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT foobar) FILTER (WHERE foobar NOT IN (SELECT foobar FROM rel_s WHERE foobar IS NOT NULL)) AS unmatched_keys
FROM rel_r
UNION ALL
SELECT 'S', count(*),
       count(*) FILTER (WHERE foobar IS NULL OR foobar NOT IN (SELECT foobar FROM rel_r WHERE foobar IS NOT NULL)),
       count(DISTINCT foobar) FILTER (WHERE foobar NOT IN (SELECT foobar FROM rel_r WHERE foobar IS NOT NULL))
FROM rel_s
"""


def key_multiplicity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side and multiplicity: how many foobar values have exactly that many rows."""
    r, s = relations(spark, tables_dir)
    return keystats.key_multiplicity_histogram(r, s, KEY)


KEY_MULTIPLICITY_HISTOGRAM_SQL = """
SELECT side, m AS multiplicity, count(*) AS keys, count(*) * m AS rows FROM (
  SELECT 'R' AS side, foobar, count(*) AS m FROM rel_r WHERE foobar IS NOT NULL GROUP BY foobar
  UNION ALL
  SELECT 'S' AS side, foobar, count(*) AS m FROM rel_s WHERE foobar IS NOT NULL GROUP BY foobar
) GROUP BY side, m
"""


def null_and_empty_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per side: rows whose foobar is NULL, empty, or only spaces."""
    r, s = relations(spark, tables_dir)
    return keystats.null_and_empty_keys(r, s, KEY)


NULL_AND_EMPTY_KEYS_SQL = """
SELECT 'R' AS side, count(*) FILTER (WHERE foobar IS NULL) AS null_keys,
       count(*) FILTER (WHERE foobar = '') AS empty_keys,
       count(*) FILTER (WHERE regexp_matches(foobar, '^ +$')) AS blank_keys FROM rel_r
UNION ALL
SELECT 'S', count(*) FILTER (WHERE foobar IS NULL), count(*) FILTER (WHERE foobar = ''),
       count(*) FILTER (WHERE regexp_matches(foobar, '^ +$')) FROM rel_s
"""


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """foobar values that differ only by surrounding spaces or leading zeros, which exact joins miss."""
    r, s = relations(spark, tables_dir)
    return keystats.near_miss_keys(r, s, KEY)


NEAR_MISS_KEYS_SQL = f"""
SELECT regexp_replace(regexp_replace(foobar, '^ +| +$', '', 'g'), '^0+(.)', '\\1') AS norm_key,
       count(*) AS spellings, sum(left_rows) AS left_rows, sum(right_rows) AS right_rows
FROM ({_KEY_SIZES_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""


def legacy_bucket_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each foobar value's bucket in the legacy job's layout with 8 reducers."""
    r, s = relations(spark, tables_dir)
    return legacy_buckets.legacy_bucket_numbers(r, s, KEY, LEGACY_REDUCERS)


def bucket_pair_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per legacy-layout bucket on each side, and the joined rows each bucket pair yields."""
    r, s = relations(spark, tables_dir)
    return legacy_buckets.bucket_pair_sizes(r, s, KEY, LEGACY_REDUCERS)


def min_bucket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest power-of-two bucket count at which every legacy-layout bucket pair fits the budget."""
    r, s = relations(spark, tables_dir)
    return legacy_buckets.min_bucket_count(r, s, KEY)


def approx_join_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The foobar join's row count from per-key counts, without producing any joined row."""
    r, s = relations(spark, tables_dir)
    return sketches.approx_join_size(r, s, KEY)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct foobar values per side, for planning bucket counts."""
    r, s = relations(spark, tables_dir)
    return sketches.approx_distinct_keys(r, KEY).select(F.lit("R").alias("side"), "est_keys", "rows").unionByName(
        sketches.approx_distinct_keys(s, KEY).select(F.lit("S").alias("side"), "est_keys", "rows")
    )


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """foobar values holding at least 1% of R, as candidates for skew handling."""
    return sketches.heavy_keys(read_table(spark, tables_dir, "rel_r"), KEY, support=0.01, counters=2000)


def approx_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct rows of R, to size a deduplication."""
    return sketches.approx_distinct_rows(read_table(spark, tables_dir, "rel_r"))


def approx_rows_per_key_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of rows per foobar value in R, to size buckets."""
    return sketches.rows_per_key_quantiles(read_table(spark, tables_dir, "rel_r"), KEY)


def join_skew_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The foobar keys whose joined rows would swamp one task, and over how many tasks the join spreads each.

    Columns: foobar, left_rows, right_rows, pairs, tasks (how many salted
    tasks share the key's pairs) and split_side ('R' or 'S': the side whose
    rows are dealt out; the other side's rows are copied to every task).
    """
    r, s = relations(spark, tables_dir)
    salts = hot_key_salts(r, s, KEY)
    sizes = keystats.join_size_by_key(r, s, KEY)
    return sizes.join(salts, sizes[KEY] == salts["__k"]).select(
        KEY,
        "left_rows",
        "right_rows",
        "pairs",
        F.col("__n").cast("bigint").alias("tasks"),
        F.when(F.col("__split_left"), F.lit("R")).otherwise(F.lit("S")).alias("split_side"),
    )
