"""A uniform sample of a join, drawn before joining.

The right rows of a key are numbered, and every left row draws the numbers of its
partners, each with the same probability.  The number drawn first is known before the
key's right rows are counted.  Left rows whose first number no key reaches are dropped
where they are, so for small samples few of them are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkit.operators.joins import suffixed_names
from joinkit.operators.ordering import number_within
from joinkit.operators.validation import require_column, require_comparable_keys
from joinkit.session import run_dir
from joinkit.sources.tables import store_parquet


def _draw_on(fraction: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with all the numbers below ``n`` that it draws, of which ``number`` is the first."""
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for rows in batches:
            number, n = (rows.column(c).to_numpy() for c in ("number", "n"))
            row = np.arange(len(n))
            while len(row):
                yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(row)) for c in ("key", "row")), pa.array(number)], ["key", "row", "number"])
                # The gaps between successes of independent trials are geometric.
                number = number + random.geometric(fraction, len(row))
                more = number < n[row]
                row, number = row[more], number[more]

    return run


def sample_join(left: DataFrame, right: DataFrame, on: str, fraction: float, seed: int = 17, suffix: str = "_right") -> DataFrame:
    """Rows of the inner join of ``left`` and ``right`` on ``on``, each kept independently with probability ``fraction``.

    The columns are those of ``equi_join``; NULL keys match nothing.
    """
    require_column(left, on, "left relation")
    require_column(right, on, "right relation")
    require_comparable_keys(left, right, on)
    if not 0 < fraction <= 1:
        raise ValueError("the fraction has to be above 0 and at most 1")

    def packed(df: DataFrame) -> DataFrame:
        return df.filter(F.col(on).isNotNull()).select(F.col(on).alias("key"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))

    work = run_dir(left.sparkSession, "sampled-join")
    partners = store_parquet(packed(right).groupBy("key").agg(F.count(F.lit(1)).alias("n")), f"{work}/partners")
    most = partners.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    first = F.floor(F.log1p(-F.rand(seed)) / F.lit(math.log1p(-fraction))) if fraction < 1 else F.lit(0)
    starts = packed(left).withColumn("number", first.cast("bigint")).filter(F.col("number") < most)
    starts = starts.join(partners, "key").filter(F.col("number") < F.col("n"))
    # Stored, so that a task that runs again can't draw other pairs.
    drawn = store_parquet(starts.mapInArrow(_draw_on(fraction, seed), starts.select("key", "row", "number").schema), f"{work}/drawn")
    others = number_within(packed(right), "key", "number")
    joined = drawn.alias("l").join(others.alias("r"), ["key", "number"]).select(F.col("l.row").alias("l"), F.col("r.row").alias("r"))
    rest = [c for c in right.columns if c != on]
    return joined.select(
        *[F.col("l")[c].alias(c) for c in left.columns], *[F.col("r")[c].alias(name) for c, name in zip(rest, suffixed_names(left.columns, rest, suffix))]
    )
