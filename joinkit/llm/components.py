"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkit.session import run_dir
from joinkit.sources.tables import store_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it reaches) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it.  Chains
    halve, so a few rounds are enough, and no step holds a node's neighbours
    together.  Each round's edges are written, which keeps plans short.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = store_parquet(df.filter("hi > lo").distinct(), run_dir(spark, "components"))
        return df, tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    current, state = stored(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")))
    while True:
        both = current.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(current.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(smallest, "hi")
        joined = smaller.select("hi", F.col("m").alias("lo")).union(smaller.select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        current, new_state = stored(joined)
        if new_state == state:
            break
        state = new_state
    roots = current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return roots.union(current.select("lo", "lo").distinct())
