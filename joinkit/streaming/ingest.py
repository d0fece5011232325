"""Landed CSV files picked up as they arrive, parsed by header into the R and S tables.

The watched folder receives files of landed lines (file_name, line_no, text);
every landed file's lines arrive together in one file, so one micro-batch
holds whole landed files.  Each batch is parsed by ``joinkit.sources.landed``:
fitting lines are appended to the relation tables (one folder per side),
misfits to the quarantine, and the file names to a ledger that keeps a file
from being read twice, even when it lands again.  All writes of a batch go to
folders named by its batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.sources import landed
from joinkit.sources.tables import path_exists
from joinkit.streaming.sources import run_until_caught_up


def files_read_before(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame | None:
    """File names recorded by earlier batches, or None before the first."""
    if not path_exists(spark, ledger):
        return None
    stored = spark.read.schema("file_name string, batch_id bigint").parquet(ledger)
    return stored.filter(F.col("batch_id") < batch_id).select("file_name")


def keep_ingesting(lines: DataFrame, files: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Ingest every landed file in the ``lines`` stream until caught up; ``files`` is the landing manifest."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = files_read_before(spark, f"{out_dir}/ledger", batch_id)
        if seen is not None:
            batch = batch.join(seen, "file_name", "left_anti")
        landed.ingest(batch, files, f"{out_dir}/landed/batch_id={batch_id}")
        batch.select("file_name").distinct().write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch_id}")

    run_until_caught_up(lines.writeStream.foreachBatch(ingest_batch), checkpoint)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows appended so far: side, file_name, line_no and the seven fields."""
    stored = spark.read.parquet(f"{out_dir}/landed").filter(F.col("state") == "accepted")
    return stored.select("side", "file_name", "line_no", *landed.R_COLUMNS)
