"""A counts table merged day by day as landed files arrive.

Merging a day's files stores the day's own counts as one layer of the table
(see ``joinkit.sources.layers``) and the files' names in a ledger; a row's count
is the sum over the layers.  Files already in the ledger are skipped, so merging
a day again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.functions.time import utc_date
from joinkit.operators.counts import row_counts
from joinkit.session import run_dir
from joinkit.sources import landed
from joinkit.sources.layers import Merge, compact_layers, newest_complete, read_layers, write_layer
from joinkit.sources.tables import read_table, store_parquet

COUNT = "cnt"


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The number of the last finished merge into the table, or None before the first."""
    return newest_complete(spark, f"{table_dir}/files", "merge")


def _summed_counts(columns: list[str]) -> Merge:
    return lambda rows: rows.groupBy(*columns).agg(F.sum(COUNT).alias(COUNT))


def merged_counts(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """The table after its last finished merge: each distinct row once with its count."""
    version = latest_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns) + f", {COUNT} bigint")
    return read_layers(spark, f"{table_dir}/counts", _summed_counts(columns), version)


def merge_counts(spark: SparkSession, table_dir: str, rows: DataFrame, files: DataFrame, columns: list[str]) -> int | None:
    """Merge the counts of ``rows`` (from the landed ``files``) into the table; returns the merge's number.

    Rows of files already in the ledger are left out; when nothing is new the
    table stays as it is and its current version is returned.
    """
    version = latest_version(spark, table_dir)
    if version is not None:
        counted = spark.read.parquet(f"{table_dir}/files").filter(F.col("merge") <= version)
        files = files.join(counted, "file_name", "left_anti")
        rows = rows.join(files.select("file_name"), "file_name", "left_semi")
    if files.limit(1).count() == 0:
        return version
    new = 0 if version is None else version + 1
    write_layer(row_counts(rows.select(*columns), COUNT), f"{table_dir}/counts", new)
    # The ledger comes last: without it the merge counts as not done, and the next one replaces its layer.
    files.select("file_name").write.mode("overwrite").parquet(f"{table_dir}/files/merge={new}")
    compact_layers(spark, f"{table_dir}/counts", _summed_counts(columns), new)
    return new


def counts_upsert_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical-row counts of landed R rows, merged one landing day at a time; each file counts once.

    Days are the UTC dates of each file's first landing, taken in order; the
    last day is then merged a second time, which changes nothing.
    """
    lines = read_table(spark, tables_dir, "csv_lines")
    manifest = read_table(spark, tables_dir, "csv_files")
    sides = landed.file_sides(manifest).filter(F.col("side") == "R")
    sides = sides.withColumn("day", utc_date("first_landed_at"))
    parsed = landed.parse_lines(landed.distinct_lines(lines)).filter("fits").join(sides.select("file_name", "day"), "file_name")
    work = run_dir(spark, "counts_by_day")
    # Parse once; each day's merge then reads only its own partition.
    rows = store_parquet(
        parsed.select("file_name", "day", *landed.place_columns(parsed, landed.R_COLUMNS)), f"{work}/landed_rows", partition_by="day"
    )
    table = f"{work}/table"
    days = [r.day for r in sides.select("day").distinct().orderBy("day").collect()]
    for day in days + days[-1:]:
        merge_counts(
            spark, table, rows.filter(F.col("day") == day), sides.filter(F.col("day") == day).select("file_name"), landed.R_COLUMNS
        )
    return merged_counts(spark, table, landed.R_COLUMNS)
