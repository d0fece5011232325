"""Near duplicates: an exact Jaccard join on word shingles, and the groups that its links form.

Texts with equal shingle sets are one node.  To find the links between different
sets, all shingles are put in many global orders; order ``i`` has the shingles of
the ``i``-th part of the hash range first, and a set's prefix in that order is
what it has of that part.  Two sets that are similar enough differ in at most
``d`` shingles, so of ``2d + 2`` orders at least ``d + 2`` give them equal prefixes.

A set brings the ``d + q`` prefixes with the most uncommon shingles into the join.
That loses nothing: the ``q`` highest of the equal prefixes have at most ``d``
unequal ones above them on either side, so similar sets meet in at least ``q``
prefixes that both bring.  Prefixes of boilerplate alone,
which unrelated texts have in common, mostly stay out, and a set that meets others in
fewer than ``q`` prefixes is dropped before any comparison.

Sets that are connected by shared prefixes form a family.  Its sets are compared
in blocks of bounded size, a task for each pair of blocks; only pairs that agree
in ``d + 2`` orders are compared in full.  A block skips sets that its links
already connect, so a large group of copies gives few links rather than all pairs,
and yet every group comes out whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinkit.llm.bitmap import possible_matches, split_by_keys
from joinkit.llm.carry import carries_other_columns
from joinkit.llm.components import connected_components
from joinkit.llm.textscan import SPACED_WORDS, Words, mix, shingles, text_slices
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

#: A shingle is common if it is in so many texts of a slice, and in such a share of them.
COMMON_TEXTS, COMMON_SHARE = 5, 0.005
#: Common shingles that are told to all tasks, the most frequent first.
COMMON_SHINGLES = 100_000
#: Shingles in a block of a family.
BLOCK_SHINGLES = 1 << 19
#: Set sizes are classed by powers of this; similar sets are in the same or in neighbouring classes.
_CLASS_RATIO = 1.5


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if ``percent`` of the distinct ``words``-word shingles of both together are in both."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if not 67 <= self.percent <= 100 or self.words < 1:
            raise ValueError("percent has to be 67 to 100, and words 1 or more")


@lru_cache(maxsize=None)
def _differ(size_class: int, percent: int) -> int:
    """The most shingles by which similar sets differ, if the larger one is of this class."""
    largest = math.ceil(_CLASS_RATIO ** (size_class + 1)) - 1
    return 2 * largest * (100 - percent) // (100 + percent)


def _meetings(differ: int) -> int:
    """Prefixes in which similar sets meet at least."""
    return min(differ + 2, 3 + differ // 8)


def _size_class(n: int) -> int:
    size_class = int(math.log(n) / math.log(_CLASS_RATIO))
    while math.ceil(_CLASS_RATIO ** (size_class + 1)) <= n:
        size_class += 1
    while math.ceil(_CLASS_RATIO**size_class) > n:
        size_class -= 1
    return size_class


def _classes(n: int, percent: int) -> Iterator[int]:
    """The classes in which a set of ``n`` shingles can have similar sets that are not equal to it."""
    own = _size_class(n)
    if _differ(own, percent):
        yield own
    if _differ(own + 1, percent) and 100 * n >= percent * math.ceil(_CLASS_RATIO ** (own + 1)):
        yield own + 1


@lru_cache(maxsize=None)
def _needed(n: int, percent: int) -> int:
    """Joined prefixes that a set of ``n`` shingles shares with every similar set at least."""
    return min((_meetings(_differ(c, percent)) for c in _classes(n, percent)), default=0) if n else 0


def prefixes(tokens: np.ndarray, common: np.ndarray, size_class: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A set's prefix in each order of a class, as one hash, and the numbers of those that it brings into the join.

    ``common`` marks the common shingles among ``tokens``.
    """
    differ = _differ(size_class, percent)
    n_orders = 2 * differ + 2
    order = (((tokens >> np.uint64(32)) * np.uint64(n_orders)) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(n_orders, np.uint64)
    np.add.at(sums, order, mix(tokens))
    hashes = mix(sums + mix(np.arange(n_orders, dtype=np.uint64) + np.uint64(size_class << 32)))
    uncommon, filled = np.bincount(order[~common], minlength=n_orders), np.bincount(order, minlength=n_orders)
    return hashes, np.lexsort((hashes, filled, uncommon))[n_orders - differ - _meetings(differ) :]


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _common(like: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles that many texts of a slice have."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            words = Words(data, ends, SPACED_WORDS)
            found, n = np.unique(np.concatenate(list(shingles(words.hashes(), words.bounds, like.words))), return_counts=True)
            often = n >= max(COMMON_TEXTS, COMMON_SHARE * rows.num_rows)
            yield pa.record_batch({"shingle": found[often].view(np.int64), "n": n[often].astype(np.int64)})

    return common


def common_shingles(texts: DataFrame, like: Similarity) -> np.ndarray:
    """The shingles that most texts share, sorted.  They steer which prefixes are joined; the result never depends on them."""
    counted = texts.select("text").mapInArrow(_common(like), "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r["shingle"] for r in counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect()], np.int64).view(np.uint64))


def _among(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(tokens), bool)
    return known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens


def _describe(like: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size and set id of each text, and the prefixes in which its set meets every similar one at least."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            words = Words(data, ends, SPACED_WORDS)
            sets = [(len(tokens), _set_id(tokens) if len(tokens) else None) for tokens in shingles(words.hashes(), words.bounds, like.words)]
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "row_key": rows.column("row_key"), "n_shingles": pa.array([n for n, _ in sets], pa.int64()),
                "set_id": pa.array([i for _, i in sets], pa.int64()), "needed": pa.array([_needed(n, like.percent) for n, _ in sets], pa.int64()),
            })

    return describe


def _joined_prefixes(like: Similarity, common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The prefixes that each set brings into the join; of equal sets in a task only the first brings any."""

    def joined_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, data, ends in text_slices(batches):
            words = Words(data, ends, SPACED_WORDS)
            ids, keys = [], []
            for tokens in shingles(words.hashes(), words.bounds, like.words):
                if not len(tokens) or (set_id := _set_id(tokens)) in seen:
                    continue
                seen.add(set_id)
                marked = _among(tokens, common.value)
                found = [prefixes(tokens, marked, c, like.percent) for c in _classes(len(tokens), like.percent)]
                if found:
                    ids.append(set_id)
                    keys.append(np.concatenate([hashes[joined] for hashes, joined in found]))
            if ids:
                yield pa.record_batch({
                    "set_id": pa.array(ids, pa.int64()),
                    "prefixes": pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate(keys).view(np.int64)),
                })

    return joined_prefixes


def linked_sets(sets: list[np.ndarray], sides: np.ndarray, like: Similarity, common: np.ndarray) -> np.ndarray:
    """For each set the number of the first one that its links reach.

    With two ``sides`` (0 and 1) only pairs across them are compared; with one, all pairs.
    """
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    flat, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(numbers, np.cumsum(sizes)[:-1])
    is_common = _among(flat, common)
    two_sided = sides.min() != sides.max()
    by_class: dict[int, list[int]] = {}
    for i, size in enumerate(sizes.tolist()):
        for size_class in _classes(size, like.percent):
            by_class.setdefault(size_class, []).append(i)
    marked = np.zeros(len(flat), bool)
    for size_class, own in by_class.items():
        found = [prefixes(sets[i], is_common[members[i]], size_class, like.percent) for i in own]
        own, hashes = np.array(own), np.stack([h for h, _ in found])
        needed = hashes.shape[1] - _differ(size_class, like.percent)
        # The rows that bring each prefix, for prefixes that several bring.
        joined = np.stack([h[j] for h, j in found])
        _, prefix, count = np.unique(joined, return_inverse=True, return_counts=True)
        prefix = prefix.reshape(joined.shape)
        rows_of = np.split(np.argsort(prefix.ravel(), kind="stable") // joined.shape[1], np.cumsum(count)[:-1])
        for row, i in enumerate(own.tolist()):
            near = [rows_of[p] for p in prefix[row][count[prefix[row]] > 1].tolist()]
            if not near:
                continue
            rows = np.flatnonzero(np.bincount(np.concatenate(near), minlength=len(own))[row + 1 :]) + row + 1
            others = own[rows]
            low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            rows = rows[(group[others] != group[i]) & (100 * low >= like.percent * high) & ((sides[others] != sides[i]) | (not two_sided))]
            agree = (hashes[rows] == hashes[row]).sum(1)
            rows, agree = rows[agree >= needed], agree[agree >= needed]
            marked[members[i]] = True
            for j in own[rows[np.argsort(-agree, kind="stable")]].tolist():
                if group[j] == group[i]:
                    continue
                both = int(np.count_nonzero(marked[members[j]]))
                if 100 * both >= like.percent * (sizes[i] + sizes[j] - both):
                    low_group, high_group = sorted((group[i], group[j]))
                    group[group == high_group] = low_group
            marked[members[i]] = False
    return group


def _compare(like: Similarity, common) -> Callable[[pa.Table], pa.Table]:
    """Links within each family of a pack; of two blocks of a large family, links between them."""

    def compare(pack: pa.Table) -> pa.Table:
        nodes, roots = pack.column("set_id").to_pylist(), pack.column("root").to_pylist()
        sides = pack.column("side").to_numpy()
        sets: list[np.ndarray] = []
        for _, data, ends in text_slices(iter(pack.select(["text"]).combine_chunks().to_batches())):
            words = Words(data, ends, SPACED_WORDS)
            sets += shingles(words.hashes(), words.bounds, like.words)
        families: dict[int, list[int]] = {}
        for i, root in enumerate(roots):
            families.setdefault(root, []).append(i)
        links = []
        for own in families.values():
            group = linked_sets([sets[i] for i in own], sides[own], like, common.value)
            links += [(nodes[own[i]], nodes[own[g]]) for i, g in enumerate(group.tolist()) if i != g]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that tells rows apart unless both id and text are equal."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def near_duplicate_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its ``n_shingles``, and its group as ``component_id``.

    A group is everything that links connect; ``component_id`` is its smallest
    ``doc_id``.  A text with fewer words than a shingle has one, its whole word
    sequence.  NULL texts and texts without words have none, and are groups of
    their own, as is every row in them.  Groups in which every id is NULL have a
    NULL ``component_id``.  The result also has ``row_key`` and ``keeper``, true
    for one row of each group (rows that repeat id and text agree in it).
    """
    spark = docs.sparkSession
    texts = _row_key(docs.select("doc_id", "text"))
    common = spark.sparkContext.broadcast(common_shingles(texts, like))
    described = store_parquet(
        texts.mapInArrow(_describe(like), "doc_id bigint, row_key bigint, n_shingles bigint, set_id bigint, needed bigint"),
        run_dir(spark, "shingle-sets"),
    )
    nodes = described.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"), F.max("n_shingles").alias("n_shingles"), F.max("needed").alias("needed")
    )
    by_prefix = Window.partitionBy("prefix").orderBy("set_id")
    # All prefixes together are larger than the texts, so they go straight into the shuffle and are not stored as well.
    brought = texts.select("text").mapInArrow(_joined_prefixes(like, common), "set_id bigint, prefixes array<bigint>")
    meetings = store_parquet(
        brought.select("set_id", F.explode("prefixes").alias("prefix"))
        .withColumn("before", F.lag("set_id").over(by_prefix)).withColumn("after", F.lead("set_id").over(by_prefix))
        .filter("before != set_id OR after != set_id").select("set_id", "prefix").distinct(), run_dir(spark, "meetings")
    )
    candidates = (
        meetings.groupBy("set_id").agg(F.count(F.lit(1)).alias("n")).join(nodes.select("set_id", "needed"), "set_id").filter("n >= needed").select("set_id")
    )
    families = connected_components(
        meetings.join(candidates, "set_id").withColumn("least", F.min("set_id").over(by_prefix))
        .filter("least < set_id").select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    )
    links = connected_components(_links(texts, nodes, families, _compare(like, common)))

    grouped = nodes.join(links.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", F.coalesce("root", "set_id").alias("root"), "first")
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    found = store_parquet(grouped.select("set_id", "root").join(firsts, "root").select("set_id", "first"), run_dir(spark, "near-duplicates"))
    alone = F.col("set_id").isNull()
    return described.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        "row_key", (alone | (F.col("row_key") == F.col("first.row_key"))).alias("keeper"),
    )


def _links(texts: DataFrame, nodes: DataFrame, families: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of each family."""
    spark = texts.sparkSession
    members = store_parquet(
        nodes.join(families.withColumnRenamed("node", "set_id"), "set_id").select("set_id", "root", "n_shingles", F.col("first.row_key").alias("row_key")),
        run_dir(spark, "families"),
    )
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    n_packs = max(1, math.ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / BLOCK_SHINGLES), spark.sparkContext.defaultParallelism)
    # A family of one block shares a task with others; a larger one has a task for each pair of its blocks.
    block = F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))
    placed = (
        members.join(sizes, "root").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
        .select(
            "row_key", "set_id", "root",
            F.when(F.col("n_blocks") == 1, F.pmod("root", F.lit(n_packs))).otherwise(F.col("root")).alias("pack"),
            F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side"),
        )
    )
    texts = possible_matches(texts.select("row_key", "text"), members, "row_key").join(members.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return placed.join(texts, "row_key").groupBy("pack", "i", "j").applyInArrow(compare, "a bigint, b bigint")


@carries_other_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest id; rows without words all stay."""
    groups = near_duplicate_groups(docs, like).filter("n_shingles > 0")
    # Rows that go, and those that repeat id and text, of which one stays; all others pass without a shuffle.
    touched = store_parquet(
        groups.groupBy("row_key").agg(F.bool_and("keeper").alias("stays"), F.count(F.lit(1)).alias("n")).filter("NOT stays OR n > 1").select("row_key", "stays"),
        run_dir(docs.sparkSession, "touched"),
    )
    possible, others = split_by_keys(_row_key(docs), touched, "row_key")
    possible = possible.join(touched, "row_key", "left")
    once = possible.filter("stays").dropDuplicates(["row_key"])
    return others.select(*docs.columns).union(possible.filter("stays IS NULL").select(*docs.columns)).union(once.select(*docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, nine tenths in common."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), Similarity(words=3, percent=90))
    return groups.select("doc_id", "n_shingles", "component_id")
