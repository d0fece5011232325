"""Jobs over the two text relations R (``rel_r``) and S (``rel_s``).

R has the columns id, rank, salary, fname, sname, married, foobar; S has the
same seven names in the order married, sname, rank, fname, salary, id, foobar.
Every field is text.  ``foobar`` is the usual join key and is heavily skewed:
one value can hold a large share of R.  Joins here split hot keys over
several tasks (``equi_join(..., split_hot_keys=True)``), so neither a hot key
on one side nor a hot many-to-many key pins one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.functions.text import fill_empty
from joinkit.operators.balance import balanced_join
from joinkit.operators.counts import duplicate_rows, join_count, row_counts
from joinkit.operators.joins import PART, bucketed_hash_join, equi_join, with_part
from joinkit.operators.keyed import key_by, tagged_union
from joinkit.operators.ordering import sort_with_positions
from joinkit.operators.partitioning import bucket_of_file, hash_partition, write_bucketed
from joinkit.operators.sampling import sample_join
from joinkit.session import run_dir, unique_table_name
from joinkit.sources.csv import read_csv, read_split, write_counts, write_csv, write_split
from joinkit.sources.tables import read_table, store_parquet

KEY = "foobar"


def relations(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """R and S as stored."""
    return read_table(spark, tables_dir, "rel_r"), read_table(spark, tables_dir, "rel_s")


def row_counts_rel_r(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct R row with its number of occurrences; NULL equals NULL."""
    return row_counts(read_table(spark, tables_dir, "rel_r"))


ROW_COUNTS_REL_R_SQL = """
SELECT id, rank, salary, fname, sname, married, foobar, count(*) AS cnt
FROM rel_r GROUP BY ALL
"""


def duplicate_rows_rel_r(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R rows that occur more than once, with their counts, for cleanup."""
    return duplicate_rows(read_table(spark, tables_dir, "rel_r"))


DUPLICATE_ROWS_REL_R_SQL = """
SELECT id, rank, salary, fname, sname, married, foobar, count(*) AS cnt
FROM rel_r GROUP BY ALL HAVING count(*) >= 2
"""


def distinct_rel_s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S without repeated rows, written as a table and read back."""
    return store_parquet(read_table(spark, tables_dir, "rel_s").distinct(), run_dir(spark, "distinct_rel_s"))


DISTINCT_REL_S_SQL = "SELECT DISTINCT married, sname, rank, fname, salary, id, foobar FROM rel_s"


def key_by_foobar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each R row keyed by foobar, the whole row kept as one comma-joined payload."""
    return key_by(read_table(spark, tables_dir, "rel_r"), KEY)


KEY_BY_FOOBAR_SQL = """
SELECT coalesce(foobar, '') AS join_key,
       concat_ws(',', coalesce(id, ''), coalesce(rank, ''), coalesce(salary, ''), coalesce(fname, ''),
                 coalesce(sname, ''), coalesce(married, ''), coalesce(foobar, '')) AS payload
FROM rel_r
"""


def drop_key_foobar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each S row keyed by foobar, with foobar left out of its payload."""
    return key_by(read_table(spark, tables_dir, "rel_s"), KEY, keep_key=False)


DROP_KEY_FOOBAR_SQL = """
SELECT coalesce(foobar, '') AS join_key,
       concat_ws(',', coalesce(married, ''), coalesce(sname, ''), coalesce(rank, ''), coalesce(fname, ''),
                 coalesce(salary, ''), coalesce(id, '')) AS payload
FROM rel_s
"""


def tagged_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R and S rows as one keyed collection, each row tagged 'R' or 'S'."""
    r, s = relations(spark, tables_dir)
    return tagged_union(r, s, KEY)


TAGGED_UNION_SQL = f"""
SELECT 'R' AS side, join_key, payload FROM ({KEY_BY_FOOBAR_SQL})
UNION ALL
SELECT 'S' AS side, join_key, payload FROM ({DROP_KEY_FOOBAR_SQL})
"""


def split_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged R and S rows written to one folder per side in one pass, then read back."""
    out = run_dir(spark, "split_by_side")
    write_split(tagged_relations(spark, tables_dir), out, by="side")
    return read_split(spark, out).select("side", "join_key", "payload")


_JOIN_R_COLUMNS = "r.id, r.rank, r.salary, r.fname, r.sname, r.married, r.foobar"
_S_REST_RIGHT = (
    "s.married AS married_right, s.sname AS sname_right, s.rank AS rank_right, "
    "s.fname AS fname_right, s.salary AS salary_right, s.id AS id_right"
)


def equi_join_on_foobar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R joined to S on identical foobar text, one row per matching pair, hot key included."""
    r, s = relations(spark, tables_dir)
    return equi_join(r, s, KEY, split_hot_keys=True)


EQUI_JOIN_ON_FOOBAR_SQL = f"""
SELECT {_JOIN_R_COLUMNS}, {_S_REST_RIGHT}
FROM rel_r r JOIN rel_s s ON r.foobar = s.foobar
"""


def equi_join_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R joined to S on foobar with a NULL key read as the empty key, as in the original files."""
    r, s = relations(spark, tables_dir)
    return equi_join(r, s, KEY, null_as="", split_hot_keys=True)


EQUI_JOIN_NULL_SAFE_SQL = f"""
SELECT r.id, r.rank, r.salary, r.fname, r.sname, r.married, coalesce(r.foobar, '') AS foobar, {_S_REST_RIGHT}
FROM rel_r r JOIN rel_s s ON coalesce(r.foobar, '') = coalesce(s.foobar, '')
"""


def equi_join_on_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R joined to S on identical id text; 007 does not match 7."""
    r, s = relations(spark, tables_dir)
    return equi_join(r, s, "id", split_hot_keys=True)


EQUI_JOIN_ON_ID_SQL = f"""
SELECT {_JOIN_R_COLUMNS},
       s.married AS married_right, s.sname AS sname_right, s.rank AS rank_right,
       s.fname AS fname_right, s.salary AS salary_right, s.foobar AS foobar_right
FROM rel_r r JOIN rel_s s ON r.id = s.id
"""


def self_join_on_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R joined with itself on id: every ordered pair of rows sharing an id, each row with itself."""
    r = read_table(spark, tables_dir, "rel_r")
    return equi_join(r, r, "id", split_hot_keys=True)


SELF_JOIN_ON_ID_SQL = """
SELECT a.id, a.rank, a.salary, a.fname, a.sname, a.married, a.foobar,
       b.rank AS rank_right, b.salary AS salary_right, b.fname AS fname_right,
       b.sname AS sname_right, b.married AS married_right, b.foobar AS foobar_right
FROM rel_r a JOIN rel_r b ON a.id = b.id
"""


def join_count_on_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The join-then-count on id, NULL fields read and written as empty text."""
    r, s = relations(spark, tables_dir)
    return join_count(fill_empty(r), fill_empty(s), "id", split_hot_keys=True)


def _filled(table: str, cols: list[str]) -> str:
    return "(SELECT " + ", ".join(f"coalesce({c}, '') AS {c}" for c in cols) + f" FROM {table})"


R_COLUMNS = ["id", "rank", "salary", "fname", "sname", "married", "foobar"]
S_COLUMNS = ["married", "sname", "rank", "fname", "salary", "id", "foobar"]

JOIN_COUNT_ON_ID_SQL = f"""
SELECT {_JOIN_R_COLUMNS},
       s.married AS married_right, s.sname AS sname_right, s.rank AS rank_right,
       s.fname AS fname_right, s.salary AS salary_right, s.foobar AS foobar_right, count(*) AS cnt
FROM {_filled('rel_r', R_COLUMNS)} r JOIN {_filled('rel_s', S_COLUMNS)} s ON r.id = s.id
GROUP BY ALL
"""

JOIN_COUNT_ON_FOOBAR_SQL = f"""
SELECT {_JOIN_R_COLUMNS}, {_S_REST_RIGHT}, count(*) AS cnt
FROM {_filled('rel_r', R_COLUMNS)} r JOIN {_filled('rel_s', S_COLUMNS)} s ON r.foobar = s.foobar
GROUP BY ALL
"""


def counts_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct R row with its multiplicity as one text line, written without a header."""
    out = run_dir(spark, "counts_text_lines")
    write_counts(row_counts(fill_empty(read_table(spark, tables_dir, "rel_r"))), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


COUNTS_TEXT_LINES_SQL = f"""
SELECT concat_ws(',', id, rank, salary, fname, sname, married, foobar) || chr(9) || CAST(cnt AS VARCHAR) AS line
FROM (SELECT *, count(*) AS cnt FROM {_filled('rel_r', R_COLUMNS)} GROUP BY ALL)
"""


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S written as CSV with one header per file and read back unchanged (NULL as empty text)."""
    out = run_dir(spark, "csv_sink_roundtrip")
    write_csv(read_table(spark, tables_dir, "rel_s"), out)
    return read_csv(spark, out, multi_line=True, check_headers=False)


CSV_SINK_ROUNDTRIP_SQL = f"SELECT * FROM {_filled('rel_s', S_COLUMNS)}"


def hash_partition_foobar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R spread over 12 partitions by foobar: rows and partitions holding each key."""
    parts = hash_partition(read_table(spark, tables_dir, "rel_r"), KEY, 12)
    return (
        parts.select(KEY, F.spark_partition_id().alias("__pid"))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("__pid").alias("n_partitions"))
    )


HASH_PARTITION_FOOBAR_SQL = "SELECT foobar, count(*) AS rows, CAST(1 AS BIGINT) AS n_partitions FROM rel_r GROUP BY foobar"


def sort_by_key_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R's ids in text order with their 0-based positions; '10' precedes '2', NULLs first."""
    r = read_table(spark, tables_dir, "rel_r").select("id")
    return sort_with_positions(r, [F.col("id").asc_nulls_first()], pos_col="pos").select("pos", "id")


SORT_BY_KEY_TEXT_SQL = """
SELECT row_number() OVER (ORDER BY id NULLS FIRST) - 1 AS pos, id FROM rel_r
"""


def sample_joined_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A uniform sample of the foobar join's rows: each kept with probability ``fraction``, and only those made."""
    return sample_join(*relations(spark, tables_dir), KEY, fraction, seed)


def hot_key_join_balance(spark: SparkSession, tables_dir: str, tasks: int = 16) -> DataFrame:
    """Joined rows that each task of the foobar join made; none makes much more than twice its share."""
    r, s = relations(spark, tables_dir)
    joined = balanced_join(r, s, KEY, tasks).withColumn("task", F.spark_partition_id())
    # Written in full by the tasks that make them, and counted from there.
    made = store_parquet(joined, run_dir(spark, "balanced_join")).groupBy("task").agg(F.count(F.lit(1)).alias("joined_rows"))
    every = spark.range(tasks).select(F.col("id").cast("int").alias("task"))
    return every.join(made, "task", "left").select("task", F.coalesce("joined_rows", F.lit(0)).alias("joined_rows"))


def bucketed_write(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """R stored as 16 buckets by foobar, sorted by foobar: rows and buckets holding each key."""
    out = run_dir(spark, "bucketed_write")
    table = write_bucketed(read_table(spark, tables_dir, "rel_r"), unique_table_name("rel_r_by_foobar"), KEY, n, out)
    stored = spark.table(table).select(KEY, bucket_of_file().alias("__bucket"))
    return stored.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("__bucket").alias("n_buckets"))


BUCKETED_WRITE_SQL = "SELECT foobar, count(*) AS rows, CAST(1 AS BIGINT) AS n_buckets FROM rel_r GROUP BY foobar"


def bucketed_join_foobar(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """R and S stored with the same 16-bucket layout by foobar, then joined without exchanging either side."""
    r, s = relations(spark, tables_dir)
    out = run_dir(spark, "bucketed_join_foobar")
    lt = write_bucketed(with_part(r, KEY), unique_table_name("rel_r_by_foobar"), KEY, n, f"{out}/R", partition_by=PART)
    rt = write_bucketed(with_part(s, KEY), unique_table_name("rel_s_by_foobar"), KEY, n, f"{out}/S", partition_by=PART)
    return bucketed_hash_join(spark, lt, rt, KEY, n)
