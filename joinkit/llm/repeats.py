"""Removal of long strings that occur more than once, with an index of sampled suffixes that grows by batches.

Indexing the suffix of every byte would be out of proportion, so suffixes are
sampled by content: every string of ``LENGTH`` bytes selects the 32-byte start
(its *head*) with the smallest hash in it.  Equal strings select equal heads at equal
distances, so a repeated string always shows as two sampled suffixes with the same
head.  About one byte in eighty starts a sampled suffix.

The index is a family of arrays of distinct heads, as hashes.  A batch of texts becomes an array
of its own, is joined on the head with the arrays that exist, and then is one of them;
arrays of equal size are merged when the next batch comes, so their number grows with the logarithm of the
number of batches.

Suffixes with a common head stand for a range of strings each.  Where the whole
ranges are equal, all their strings repeat.  Where they differ, at the edges of a
common passage, their strings are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.llm.bitmap import possible_matches, split_by_keys
from joinkit.llm.carry import carries_other_columns
from joinkit.llm.textscan import RangeHasher, mix, text_slices
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

#: Strings of so many bytes are removed if they start anywhere else as well.
LENGTH = 200
_HEAD = 32
_PLACE_BITS = np.uint64(30)
#: Batches into which a table is cut for the index.
BATCHES = 4
#: A head with more different ranges than this is compared in several tasks.
RANGES_PER_TASK = 50_000


def sample_suffixes(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The sampled suffixes of a slice of texts.

    ``text`` is the number of the text.  The strings that start at bytes ``first``
    to ``last`` of the slice selected the ``head`` at byte ``place``; ``range`` is
    the hash of all that they cover.
    """
    starts, stops = ends[:-1], ends[1:] - LENGTH + 1
    text = np.flatnonzero(stops > starts)
    if not len(text):
        return {name: np.zeros(0, np.int64) for name in ("text", "first", "last", "place", "head", "range")}
    hasher = RangeHasher(data)
    heads = hasher.every(_HEAD)
    least = ((heads >> _PLACE_BITS) << _PLACE_BITS) | np.arange(len(heads), dtype=np.uint64)
    width, choices = 1, LENGTH - _HEAD + 1
    while 2 * width <= choices:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if choices > width:
        least = np.minimum(least[: width - choices], least[choices - width :])
    n = (stops - starts)[text]
    string = np.repeat(starts[text] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    place = (least[string] & np.uint64((1 << 30) - 1)).astype(np.int64)
    opens = np.ones(len(string), bool)
    opens[1:] = (place[1:] != place[:-1]) | (string[1:] != string[:-1] + 1)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(string)) - 1
    place = place[first]
    first, last = string[first], string[last]
    return {
        "text": np.searchsorted(ends, first, "right") - 1, "first": first, "last": last, "place": place,
        "head": heads[place], "range": hasher(first, last + LENGTH) ^ mix((place - first).astype(np.uint64)),
    }


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, ends in text_slices(batches):
        found = sample_suffixes(data, ends)
        keys, start = rows.column("row_key").to_numpy(), ends[found["text"]]
        yield pa.record_batch({
            "head": found["head"].view(np.int64), "range": found["range"].view(np.int64), "row_key": keys[found["text"]],
            "first": (found["first"] - start).astype(np.int32), "last": (found["last"] - start).astype(np.int32),
        })


class SuffixArrays:
    """Sorted arrays of heads, one for each power of two of batches at most."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._levels: list[tuple[int, DataFrame]] = []
        self._written = 0

    def _store(self, heads: DataFrame) -> DataFrame:
        self._written += 1
        return store_parquet(heads.sortWithinPartitions("head"), f"{self._folder}/array-{self._written}")

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch; returns the heads (``head``) that repeat within it or that earlier batches have as well."""
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, one), (_, other) = self._levels.pop(), self._levels.pop()
            self._levels.append((2 * size, self._store(one.union(other).groupBy("head").agg(F.max("again").alias("again")))))
        own = self._store(suffixes.groupBy("head").agg((F.count(F.lit(1)) > 1).alias("again")))
        repeated = own.filter("again").select("head")
        for _, level in self._levels:
            repeated = repeated.union(own.join(level.select("head"), "head", "left_semi").select("head"))
        self._levels.append((1, own))
        return store_parquet(repeated.distinct(), f"{self._folder}/repeated-{self._written}")


_COVERED = {"head": pa.int64(), "row_key": pa.int64(), "first": pa.int32(), "alone": pa.bool_(), "n_tasks": pa.int32(), "bytes": pa.binary()}


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each range that has to be compared."""
    for rows, data, ends in text_slices(batches):
        out: dict[str, list] = {name: [] for name in _COVERED}
        for start, key, ranges in zip(ends.tolist(), rows.column("row_key").to_pylist(), rows.column("ranges").to_pylist()):
            for r in ranges:
                covered = data[start + r["first"] : start + r["last"] + LENGTH].tobytes()
                for name, value in (r | {"row_key": key, "bytes": covered}).items():
                    if name in out:
                        out[name].append(value)
        yield pa.record_batch({name: pa.array(values, _COVERED[name]) for name, values in out.items()})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that occur in two ranges, as spans of the ranges that stand alone."""
    hashes, keys, starts, alone = [], [], [], []
    for batch in batches:
        sizes = np.array([len(b) for b in batch.column("bytes").to_pylist()], np.int64)
        if not len(sizes):
            continue
        data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
        n = sizes - LENGTH + 1
        offset = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        own = RangeHasher(data).every(LENGTH)[np.repeat(np.cumsum(sizes) - sizes, n) + offset]
        # Equal strings have equal hashes, so the tasks that share a head divide its strings by hash.
        n_tasks, task = (np.repeat(batch.column(c).to_numpy().astype(np.uint64), n) for c in ("n_tasks", "task"))
        mine = own % n_tasks == task
        hashes.append(own[mine])
        keys.append(np.repeat(batch.column("row_key").to_numpy(), n)[mine])
        starts.append((np.repeat(batch.column("first").to_numpy(), n) + offset)[mine])
        alone.append(np.repeat(batch.column("alone").to_numpy(zero_copy_only=False), n)[mine])
    if hashes:
        _, place, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        chosen = np.flatnonzero((count[place] > 1) & np.concatenate(alone))
        keys, starts = np.concatenate(keys)[chosen], np.concatenate(starts)[chosen]
        order = np.lexsort((starts, keys))
        keys, starts = keys[order], starts[order]
        opens = np.ones(len(keys), bool)
        opens[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(keys))[: len(first)] - 1
        yield pa.record_batch({"row_key": keys[first], "first": starts[first].astype(np.int32), "last": starts[last].astype(np.int32)})


def find_repeats(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated strings of ``texts`` (``row_key``, ``text``).

    Returns the spans (``row_key``, ``first``, ``last``: repeated strings start at
    these bytes and all between), which can overlap, and the texts that have any.
    """
    spark = texts.sparkSession
    folder = run_dir(spark, "repeats")
    suffixes = store_parquet(
        texts.mapInArrow(_suffixes, "head bigint, range bigint, row_key bigint, first int, last int"), f"{folder}/suffixes"
    )
    arrays = SuffixArrays(spark, folder)
    repeated = [arrays.add(suffixes.filter(F.pmod("row_key", F.lit(BATCHES)) == batch)) for batch in range(BATCHES)]
    heads = repeated[0]
    for more in repeated[1:]:
        heads = heads.union(more)
    found = store_parquet(suffixes.join(heads.distinct(), "head"), f"{folder}/found")

    ranges = store_parquet(
        found.groupBy("head", "range").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "first", "last")).alias("one")), f"{folder}/ranges"
    )
    whole = found.join(ranges.filter("n > 1").select("head", "range"), ["head", "range"], "left_semi").select("row_key", "first", "last")
    # Heads with ranges that differ, one of which at least occurs once only.
    contested = ranges.groupBy("head").agg(F.count(F.lit(1)).alias("n_ranges"), F.min("n").alias("least")).filter("n_ranges > 1 AND least = 1")
    compared = ranges.join(contested, "head").select(
        F.col("one.row_key").alias("row_key"),
        F.struct("head", "one.first", "one.last", (F.col("n") == 1).alias("alone"), F.ceil(F.col("n_ranges") / RANGES_PER_TASK).cast("int").alias("n_tasks")).alias("r"),
    )
    kind = "array<struct<head:bigint,first:int,last:int,alone:boolean,n_tasks:int>>"
    needed = store_parquet(compared.groupBy("row_key").agg(F.collect_list("r").alias("ranges")).join(whole.select("row_key").distinct(), "row_key", "full"), f"{folder}/needed")
    affected = store_parquet(
        possible_matches(texts, needed, "row_key").join(needed, "row_key").dropDuplicates(["row_key"]).select("row_key", "text", F.coalesce("ranges", F.array().cast(kind)).alias("ranges")),
        f"{folder}/texts",
    )
    covered = affected.filter(F.size("ranges") > 0).mapInArrow(
        _cover, "head bigint, row_key bigint, first int, alone boolean, n_tasks int, bytes binary"
    )
    partly = (
        covered.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("n_tasks") - 1))).repartition("head", "task")
        .mapInArrow(_compare, "row_key bigint, first int, last int")
    )
    return whole.union(partly), affected.select("row_key", "text")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, ends in text_slices(batches):
        out: dict[str, list] = {"n_removed": [], "n_spans": [], "kept": [], "kept_sha256": []}
        for i, spans in enumerate(rows.column("spans").to_pylist()):
            text = data[ends[i] : ends[i + 1]]
            edge = np.zeros(len(text) + 1, np.int32)
            np.add.at(edge, [s["first"] for s in spans], 1)
            np.add.at(edge, [s["last"] + LENGTH for s in spans], -1)
            removed = np.cumsum(edge[:-1]) > 0
            runs = np.split(np.arange(len(text)), np.flatnonzero(removed[1:] != removed[:-1]) + 1)
            kept = [text[run].tobytes() for run in runs if len(run) and not removed[run[0]]]
            out["n_removed"].append(int(removed.sum()))
            out["n_spans"].append(len(runs) - len(kept))
            # Each run by itself, so that halves of two characters never become one.
            out["kept"].append("".join(run.decode("utf-8", "ignore") for run in kept))
            out["kept_sha256"].append(hashlib.sha256(b"".join(kept)).hexdigest())
        yield pa.record_batch({"row_key": rows.column("row_key")} | {
            n: pa.array(v, {"kept": pa.string(), "kept_sha256": pa.string()}.get(n, pa.int64())) for n, v in out.items()
        })


def cut_repeats(texts: DataFrame) -> DataFrame:
    """For each ``row_key`` of ``texts`` that loses bytes: ``n_removed``, ``n_spans`` (removed runs), the text that is ``kept`` and the ``kept_sha256`` of its bytes."""
    spans, affected = find_repeats(texts)
    spans = spans.groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return affected.join(spans, "row_key").mapInArrow(_cut, "row_key bigint, n_removed bigint, n_spans bigint, kept string, kept_sha256 string")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that tells rows apart unless both id and text are equal."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


@carries_other_columns("doc_id", "text")
def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings taken out of ``text``.

    Every byte goes that belongs to a ``LENGTH``-byte string which also starts
    elsewhere in the table, in the same text or another, overlaps included; first
    occurrences go as well.  Bytes that a cut leaves of a split character go too.
    NULL and short texts stay as they are.  Other columns are kept.
    """
    keyed = with_row_key(docs)
    cut = cut_repeats(keyed.select("row_key", "text")).select("row_key", F.col("kept").alias("__kept"))
    cut = store_parquet(cut, run_dir(docs.sparkSession, "cut-texts"))
    possible, others = split_by_keys(keyed, cut, "row_key")
    clean = F.coalesce("__kept", "text")
    changed = possible.join(cut, "row_key", "left").withColumn("text", clean)
    return changed.select(*docs.columns).union(others.select(*docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many bytes repeat elsewhere, in how many runs, and a digest of the rest."""
    docs = with_row_key(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    whole = docs.select(
        "doc_id", "row_key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha256"),
    )
    cut = cut_repeats(docs.select("row_key", "text")).drop("kept")
    zero = F.lit(0).cast("bigint")
    return whole.join(cut, "row_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
