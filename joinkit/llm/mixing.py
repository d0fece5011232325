"""Mixing sources to target weights: how often each document is taken so that sources reach their shares.

Each source has a target in words.  Its repetition rate is the target over its
size; every document is taken ``floor(rate)`` times, plus once more with a
probability equal to the remaining fraction.  That draw hashes the document's id
with a seed, so reruns agree.  Several seeds are tried for each source, more of them
the fewer documents it has, and the one whose total comes nearest to the target is
used, which evens out small sources and very long documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinkit.llm.carry import carries_other_columns
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
#: Seeds tried for every source at least, and draws made for a source with few documents.
SEEDS, DRAWS = 16, 1 << 14
#: Sources whose statistics are broadcast; a row takes less than a kilobyte.
BROADCAST_SOURCES = 50_000
MAX_RATE = 3
#: Weights of the sources in order of name, repeating.
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """Each source's target, from its ``source_size`` and its place in the order of source names (NULL last).

    The sources share the sum of all sizes by weight.  A target stops at
    ``max_rate`` times its source's size, and what it leaves is shared by weight
    among the others until none is above its limit.  With sources in order of
    limit per weight, those that stop come first: a source stops exactly when
    its limit per weight is below what is left for it and all later ones, per
    weight.  So two running sums find every target without iterating.  The input
    has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*(F.lit(w) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_limit = Window.orderBy("limit_per_weight", F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit_per_weight", max_rate * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - max_rate * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
        .withColumn("per_weight", F.col("left") / F.sum("weight").over(later))
        .withColumn("level", F.min(F.when(F.col("limit_per_weight") >= F.col("per_weight"), F.struct("limit_per_weight", "per_weight"))).over(everything)["per_weight"])
        .withColumn("target", F.least(max_rate * F.col("source_size"), F.col("weight") * F.col("level")).cast("double"))
        .drop("weight", "limit_per_weight", "left", "per_weight", "level")
    )


def _draw(seed: Column) -> Column:
    """A number in [0, 1) from a document's id and a seed."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("string"), seed), F.lit(1 << 30)) / float(1 << 30)


def _copies(seed: Column) -> Column:
    """Times that a document is taken at its source's ``rate``."""
    return F.floor("rate") + (_draw(seed) < F.col("rate") - F.floor("rate")).cast("bigint")


def source_rates(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """One row for each source: ``source_size``, ``target``, ``rate`` and the ``seed`` of its draws.

    ``sized`` holds ``doc_id``, ``source`` and ``size`` of every document.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_documents"))
    rates = source_targets(sizes, weights, max_rate)
    rates = rates.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    n_seeds = F.greatest(F.lit(SEEDS), F.floor(DRAWS / F.col("n_documents"))).cast("int")
    totals = (
        with_source(sized.select("doc_id", "source", "size"), rates.withColumn("n_seeds", n_seeds))
        .withColumn("seed", F.explode(F.sequence(F.lit(0), F.col("n_seeds") - 1)))
        .groupBy("source", "seed").agg(F.sum(F.col("size") * _copies(F.col("seed"))).alias("taken"), F.first("target").alias("aim"))
    )
    nearest = totals.groupBy("source").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("aim")), "seed")).alias("nearest"))
    return with_source(nearest, rates).select("source", "source_size", "target", "rate", F.col("nearest.seed").alias("seed"))


def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with the columns of their source; NULL is a source too."""
    sources = sources.withColumnRenamed("source", "__source")
    return docs.join(sources, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``, the times the mix takes a document.

    Needs the columns ``doc_id``, ``text`` and ``source``; columns named like a
    result give way to it.  A NULL text has no words.  Rows that repeat an id
    share one draw.  A source without words has target 0 and is not taken.
    An empty table gives an empty mix.

    Sizes are stored once, without the texts.  The statistics of the sources are
    stored as well; up to ``BROADCAST_SOURCES`` of them are broadcast, so that
    documents are not shuffled, and beyond that Spark joins them by its own plan.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    sized = store_parquet(docs.select("doc_id", "source", size.alias("size")), run_dir(spark, "mix-sizes"))
    rates = store_parquet(source_rates(sized, weights, max_rate), run_dir(spark, "mix-rates"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    docs = docs.drop("size", "source_size", "target", "copies", "rate", "seed")
    return with_source(docs.withColumn("size", size), rates).withColumn("copies", _copies(F.col("seed"))).drop("rate", "seed")


@carries_other_columns("doc_id", "text", "source")
def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rate: int = MAX_RATE) -> DataFrame:
    """The mix itself: every document of ``docs`` as often as :func:`plan_mix` takes it, with its own columns."""
    planned = plan_mix(docs, weights, max_rate)
    copies = planned.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return copies.select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")
