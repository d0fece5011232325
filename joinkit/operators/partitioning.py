"""Hash partitioning with a local sort, and bucketed tables for shuffle-free joins."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinkit.operators.validation import require_column


def hash_partition(df: DataFrame, on: str, n: int, sort: bool = True) -> DataFrame:
    """Exactly ``n`` partitions by the hash of ``on``, each ordered by ``on``.

    Every key lies wholly in one partition.  There is no global order; within
    a partition text sorts in binary UTF-8 order, NULLs first.
    """
    require_column(df, on)
    if n < 1:
        raise ValueError("number of partitions must be at least 1")
    out = df.repartition(n, F.col(on))
    return out.sortWithinPartitions(F.col(on).asc_nulls_first()) if sort else out


def write_bucketed(
    df: DataFrame,
    table: str,
    on: str,
    n: int,
    path: str,
    sort: bool = True,
    partition_by: str | None = None,
    mode: str = "overwrite",
    cluster_files: int = 0,
) -> str:
    """Store ``df`` as a Parquet table of ``n`` buckets by ``on``, sorted by ``on`` in each bucket.

    The table is registered in the catalog under ``table`` with its files at
    ``path``; equal keys land in equally numbered buckets of every table
    written with the same ``n`` and key type.  Rows are dealt to the write tasks
    in the order of bucket, key and a hash of the row, so a bucket's files follow
    each other in key order, there are at most tasks + ``n`` of them (for each
    value of ``partition_by``), and a hot key spreads over several tasks.  With
    ``cluster_files=k`` the rows are instead hash-partitioned into k x ``n``
    partitions by the same hash as the buckets, so every task writes exactly
    one file of one bucket: k files per bucket, but a hot key's bucket is
    written by one task.  Returns the table name.
    """
    require_column(df, on)
    if cluster_files:
        df = df.repartition(cluster_files * n, F.col(on))
    elif sort:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        order = [F.col(partition_by)] if partition_by else []
        # The same hash that numbers the buckets of a bucketed table.
        order += [F.pmod(F.hash(on), F.lit(n)), F.col(on), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
        df = df.repartitionByRange(parts, *order)
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.bucketBy(n, on)
    if sort:
        writer = writer.sortBy(on)
    writer.saveAsTable(table)
    return table


_BUCKET_IN_FILE = re.compile(r"_(\d{5})(?:\.c\d+)?\.")


def bucket_of_file(file_col: Column | None = None) -> Column:
    """The bucket number a stored row comes from, read from its data file's name (int)."""
    name = file_col if file_col is not None else F.input_file_name()
    return F.regexp_extract(name, _BUCKET_IN_FILE.pattern, 1).cast("int")
