"""Files that land again: changed ones are read as a new version, unchanged ones are skipped.

Landings are compared by a digest of their lines, so no text is compared with
earlier text, and the lines of skipped landings are never split into fields.  The
folder of a versioned table holds ``lines``, the rows of every version with the
misfit lines apart, and ``landings``, the ledger with each landing's digest and
version.  A run counts as done once its part of the ledger is written; one that was
stopped before is done anew in the same places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinkit.functions.text import as_text
from joinkit.sources import landed
from joinkit.sources.layers import newest_complete
from joinkit.sources.tables import store_parquet

_LEDGER = (
    "landing_id bigint, file_name string, side string, landed_at timestamp, digest string, version int, is_new boolean, run int"
)
_LINES = ", ".join(
    ["landing_id bigint, file_name string, version int, side string, line_no bigint", *(f"{c} string" for c in landed.R_COLUMNS),
     "n_fields int, n_names int, text string, run int, fits boolean"]
)


def line_digests(lines: DataFrame) -> DataFrame:
    """(landing_id, digest): equal for landings with the same set of (line_no, text), whatever their order and copies.

    The digest is made of the number of lines and two independent sums of 64-bit hashes.
    """
    hashes = lines.select("landing_id", F.xxhash64("line_no", "text").alias("a"), F.xxhash64("text", "line_no", F.lit("b")).alias("b")).distinct()
    sums = [F.sum(F.col(c).cast("decimal(38,0)")).cast("string") for c in ("a", "b")]
    return hashes.groupBy("landing_id").agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *sums).alias("digest"))


def _with_versions(new: DataFrame, known: DataFrame) -> DataFrame:
    """``new`` landings with their version, and whether they begin it; ``known`` ones came before."""
    order = F.struct("landed_at", "landing_id")
    last = known.groupBy("file_name").agg(F.max_by(F.struct("digest", "version"), order).alias("last"))
    by_time = Window.partitionBy("file_name").orderBy("landed_at", "landing_id")
    before = F.coalesce(F.lag("digest").over(by_time), F.col("last.digest"))
    marked = new.join(last, "file_name", "left").withColumn("is_new", ~F.col("digest").eqNullSafe(before))
    so_far = F.sum(F.col("is_new").cast("int")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("version", (F.coalesce("last.version", F.lit(0)) + so_far).cast("int")).drop("last")


def ingest_versions(spark: SparkSession, table_dir: str, landings: DataFrame, lines: DataFrame) -> int | None:
    """Read all ``landings`` that the table doesn't know yet; returns the number of its last run that read any.

    ``landings`` has landing_id, file_name, side and landed_at, ``lines`` has
    landing_id, line_no and text.  A file's landings follow each other by landed_at,
    then by id; those of an earlier run come before.  The first one is version 1.
    Each later one whose lines differ from those of the landing just before is the
    next version, also if it has no lines or goes back to older ones.
    """
    done = newest_complete(spark, f"{table_dir}/landings", "run")
    run = 0 if done is None else done + 1
    known = spark.createDataFrame([], _LEDGER)
    if done is not None:
        known = spark.read.schema(_LEDGER).parquet(f"{table_dir}/landings").filter(F.col("run") <= done)
    new = landings.select("landing_id", "file_name", "side", "landed_at").join(known, "landing_id", "left_anti")
    if new.isEmpty():
        return done
    lines = lines.select("landing_id", "line_no", "text")
    digests = line_digests(lines.join(new, "landing_id", "left_semi"))
    compared = new.join(digests, "landing_id", "left").fillna("no lines", "digest")
    ledger = store_parquet(_with_versions(compared, known), f"{table_dir}/compared/run={run}")

    changed = ledger.filter("is_new").select("landing_id", "file_name", "version", "side")
    parsed = landed.parse_lines(lines.join(changed, "landing_id", "left_semi").distinct(), by="landing_id").join(changed, "landing_id")
    fields = [F.when(F.col("fits"), as_text(landed.field_by_name(c))).alias(c) for c in landed.R_COLUMNS]
    rows = parsed.select(
        "landing_id", "file_name", "version", "side", "line_no", *fields,
        "n_fields", "n_names", F.when(~F.col("fits"), F.col("text")).alias("text"), "fits",
    )
    store_parquet(rows, f"{table_dir}/lines/run={run}", partition_by="fits")
    ledger.write.mode("overwrite").parquet(f"{table_dir}/landings/run={run}")
    return run


def _stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of all finished runs."""
    done = newest_complete(spark, f"{table_dir}/landings", "run")
    if done is None:
        return spark.createDataFrame([], _LINES)
    return spark.read.schema(_LINES).parquet(f"{table_dir}/lines").filter(F.col("run") <= done)


def version_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of every version of every file, fields placed by header name."""
    return _stored(spark, table_dir).filter("fits").select("file_name", "version", "side", "line_no", *landed.R_COLUMNS)


def version_misfits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines whose number of fields differs from their header's, with file, version and line number."""
    return _stored(spark, table_dir).filter("NOT fits").select("file_name", "version", "side", "line_no", "n_fields", "n_names", "text")
