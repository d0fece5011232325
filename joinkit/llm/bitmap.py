"""A fixed-size look-ahead for joins of long rows with few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in the bitmap; with 64 in a row it is at most 65,536 rows, so it can always be broadcast.
BITS = 1 << 22


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may be among ``keys``, and those for which it certainly is not.

    The first part holds every match and some others, so an exact join has to
    follow; it then shuffles few of the long rows.  With very many keys the
    bitmap fills up and only saves less.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({column}), {BITS}) & 63 as int))")
    bitmap = keys.select(F.shiftright(slot, 6).alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    looked_up = rows.withColumn("__word", F.shiftright(slot, 6)).join(F.broadcast(bitmap), "__word", "left")
    possible = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return looked_up.filter(possible).select(*rows.columns), looked_up.filter(~possible).select(*rows.columns)


def possible_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The first part of :func:`split_by_keys`."""
    return split_by_keys(rows, keys, column)[0]
