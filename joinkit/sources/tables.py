"""Stored tables: input tables under a base folder, and intermediate tables written to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path``, and those above it, unless it exists."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def stage_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the commit marker of a finished Spark write."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def store_parquet(df: DataFrame, path: str, partition_by: str | list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Reading back cuts the lineage, so later stages start from the files and
    a lost executor costs a re-read rather than a recomputation.  The schema
    is given on read, so an empty result reads back as an empty table;
    partition columns come last, as Spark reads them.
    """
    folders = [partition_by] if isinstance(partition_by, str) else partition_by or []
    writer = df.write.mode(mode)
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)
    fields = [f for f in df.schema.fields if f.name not in folders]
    fields += [df.schema[name] for name in folders]
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)
