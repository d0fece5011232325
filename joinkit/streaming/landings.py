"""Landings per snapshot day, kept current as the landing manifest arrives as a stream.

Distinct counts are not available in a streaming aggregation, so each
micro-batch writes its partial counts per day (landings and late landings) and
its distinct (day, file) pairs to folders named by its batch id.  The table
is their sum and the distinct pairs over all batches; a replayed batch
replaces its own folders, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.functions.time import utc_date
from joinkit.streaming.sources import run_until_caught_up

LATE_AFTER = "INTERVAL 24 HOURS"


def is_late() -> Column:
    """A landing more than 24 hours after its snapshot: what a 24-hour watermark on snapshot time would drop."""
    return F.col("landed_at") > F.col("snapshot_at") + F.expr(LATE_AFTER)


def keep_landing_counts(landings: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Count landings, late landings and distinct files per snapshot day until caught up."""

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        day = utc_date("snapshot_at").alias("snapshot_day")
        batch.groupBy(day).agg(
            F.count(F.lit(1)).alias("landings"), F.count(F.when(is_late(), F.lit(1))).alias("late_landings")
        ).write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
        batch.select(day, "file_name").distinct().write.mode("overwrite").parquet(f"{out_dir}/files/batch_id={batch_id}")

    run_until_caught_up(landings.writeStream.foreachBatch(count_batch), checkpoint)


def landing_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """snapshot_day, landings, late_landings and distinct_files over every batch so far."""
    counts = spark.read.schema("snapshot_day date, landings bigint, late_landings bigint, batch_id bigint").parquet(
        f"{out_dir}/counts"
    )
    files = spark.read.schema("snapshot_day date, file_name string, batch_id bigint").parquet(f"{out_dir}/files")
    totals = counts.groupBy("snapshot_day").agg(
        F.sum("landings").alias("landings"), F.sum("late_landings").alias("late_landings")
    )
    distinct = files.groupBy("snapshot_day").agg(F.countDistinct("file_name").alias("distinct_files"))
    return totals.join(distinct, "snapshot_day").select(
        "snapshot_day",
        F.col("landings").cast("bigint"),
        F.col("late_landings").cast("bigint"),
        F.col("distinct_files").cast("bigint"),
    )
