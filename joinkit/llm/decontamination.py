"""Benchmark decontamination: find the word windows of test items in training texts with an FM-index per shard.

Each task indexes shards of its texts, about ``SHARD_WORDS`` words at a time, and
looks up all windows of the test items in them at once.  A shard's alphabet is the
test items' vocabulary; other words end a stretch, and stretches shorter than the
shortest window are left out, as no window can stand in them.  Windows are found
from their last word to their first by backward search, with ranks from a wavelet
tree over the Burrows-Wheeler transform.  Occurrences are located by walking back
to the next sampled suffix position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.llm.carry import carries_other_columns
from joinkit.llm.textscan import LETTER_WORDS, Words, text_slices
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

WINDOW = 10
#: Every so many text positions, an index keeps the position of the suffix.
SAMPLE_EVERY = 8
SHARD_WORDS = 1 << 20
#: Words of test items that are sent to every task at once; more items are searched in several passes.
PASS_WORDS = 2_000_000


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``text``, by doubling the compared length until all differ.

    Only suffixes that are still tied are sorted again.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    first = np.ones(n, bool)
    first[1:] = text[order[1:]] != text[order[:-1]]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.flatnonzero(first)[np.cumsum(first) - 1]
    length = 1
    while not first.all():
        tied = ~first
        tied[:-1] |= ~first[1:]
        places = np.flatnonzero(tied)
        suffixes = order[places]
        own, after = rank[suffixes], rank[np.minimum(suffixes + length, n)]
        again = np.lexsort((after, own))
        order[places] = suffixes[again]
        own, after = own[again], after[again]
        first[places[1:]] = (own[1:] != own[:-1]) | (after[1:] != after[:-1])
        first[places[0]] = True
        starts = np.flatnonzero(first)
        rank[order[places]] = starts[np.searchsorted(starts, places, "right") - 1]
        length *= 2
    return order


class WaveletTree:
    """Ranks of symbols in a sequence, one level of bits after the other, from the highest."""

    def __init__(self, sequence: np.ndarray, n_bits: int):
        self._levels = []
        for bit in range(n_bits - 1, -1, -1):
            ones = (sequence >> bit) & 1
            before = np.zeros(len(sequence) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self._levels.append((bit, before, len(sequence) - int(before[-1])))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        start = np.zeros(len(places), np.int64)
        for bit, before, n_zeros in self._levels:
            one = (symbols >> bit) & 1 == 1
            start = np.where(one, n_zeros + before[start], start - before[start])
            places = np.where(one, n_zeros + before[places], places - before[places])
        return places - start


class FMIndex:
    """Finds words sequences in a text of numbers from 1 on; 0 separates and is in no pattern."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        # A last symbol that is smaller than all others and occurs once, so that every step back is unique.
        text = np.append(text + 1, 0)
        n_symbols += 1
        order = suffix_array(text)
        self._last = text[order - 1]
        self._before = np.zeros(n_symbols + 1, np.int64)
        self._before[1:] = np.cumsum(np.bincount(text, minlength=n_symbols))[:n_symbols]
        self._ranks = WaveletTree(self._last, max(1, (n_symbols - 1).bit_length()))
        self._sampled = order % SAMPLE_EVERY == 0
        self._samples = order[self._sampled]
        self._n_sampled = np.cumsum(self._sampled) - 1

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of suffixes that start with each pattern (one a row), as starts and stops."""
        starts, stops = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self._last))
        alive = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbols = patterns[alive, column] + 1
            starts[alive] = self._before[symbols] + self._ranks.rank(symbols, starts[alive])
            stops[alive] = self._before[symbols] + self._ranks.rank(symbols, stops[alive])
            alive = alive[starts[alive] < stops[alive]]
        found = np.zeros(len(patterns), bool)
        found[alive] = True
        return np.where(found, starts, 0), np.where(found, stops, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row's suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self._sampled[rows])
        while len(walking):
            symbols = self._last[rows[walking]]
            rows[walking] = self._before[symbols] + self._ranks.rank(symbols, rows[walking])
            steps[walking] += 1
            walking = walking[~self._sampled[rows[walking]]]
        return self._samples[self._n_sampled[rows]] + steps


@dataclass(frozen=True)
class TestWindows:
    """Windows of test items: a matrix of vocabulary numbers for each window length, and the items that hold each window."""

    vocabulary: np.ndarray
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @staticmethod
    def of(items: list[tuple[object, str | None]], window: int = WINDOW) -> TestWindows:
        """Items with fewer words than ``window`` are one window; those without words have none."""
        table = pa.record_batch({"text": pa.array([text for _, text in items], pa.string())})
        ids = ["" if i is None else str(i) for i, _ in items]
        owners: dict[tuple[int, ...], set[str]] = {}
        for rows, data, ends in text_slices(iter([table])):
            words = Words(data, ends, LETTER_WORDS)
            hashes = words.hashes().tolist()
            for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                for start in range(a, max(a + 1, b - window + 1)) if b > a else ():
                    owners.setdefault(tuple(hashes[start : min(b, start + window)]), set()).add(ids[i])
            ids = ids[rows.num_rows :]
        vocabulary = np.unique(np.array([w for window_ in owners for w in window_], np.uint64))
        by_length = {}
        for length in {len(w) for w in owners}:
            own = {w: sorted(o) for w, o in owners.items() if len(w) == length}
            by_length[length] = (np.searchsorted(vocabulary, np.array(list(own), np.uint64)) + 1, list(own.values()))
        return TestWindows(vocabulary, by_length)


def find_windows(hashes: np.ndarray, bounds: np.ndarray, tests: TestWindows) -> Iterator[tuple[np.ndarray, int, list[list[str]]]]:
    """For each window length the occurrences in a shard: their first words, the length, and the items of each."""
    if not len(hashes) or not len(tests.vocabulary):
        return
    symbols = np.searchsorted(tests.vocabulary, hashes)
    known = tests.vocabulary[np.minimum(symbols, len(tests.vocabulary) - 1)] == hashes
    # Stretches of known words within one text.
    opens = known.copy()
    opens[1:] &= ~known[:-1]
    inner = bounds[bounds < len(hashes)]
    opens[inner] = known[inner]
    starts = np.flatnonzero(opens)
    breaks = ~known
    breaks[inner] = True
    breaks = np.append(np.flatnonzero(breaks), len(hashes))
    stops = breaks[np.searchsorted(breaks, starts, "right")]
    long = stops - starts >= min(tests.by_length)
    starts, sizes = starts[long], (stops - starts)[long]
    if not len(starts):
        return
    # The stretches one after the other, each followed by a separator.
    begin = np.cumsum(sizes + 1) - (sizes + 1)
    source = np.repeat(starts - begin, sizes + 1) + np.arange(int((sizes + 1).sum()))
    text = symbols[np.minimum(source, len(hashes) - 1)] + 1
    text[begin + sizes] = 0
    index = FMIndex(text, len(tests.vocabulary) + 1)
    for length, (patterns, owners) in tests.by_length.items():
        first, last = index.search(patterns)
        n = last - first
        rows = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        which = np.repeat(np.arange(len(patterns)), n)
        yield source[index.locate(rows)], length, [owners[w] for w in which.tolist()]


_SPANS = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans that cover the same places, in order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _mark(tests: TestWindows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            words = Words(data, ends, LETTER_WORDS)
            hashes, bounds = words.hashes(), words.bounds
            spans = [[(s["start"], s["stop"]) for s in own] for own in rows.column("word_spans").to_pylist()]
            items = [set(own) for own in rows.column("items").to_pylist()]
            text = 0
            while text < rows.num_rows:
                stop = max(text + 1, int(np.searchsorted(bounds, bounds[text] + SHARD_WORDS, "right")) - 1)
                first = bounds[text]
                for places, length, owners in find_windows(hashes[first : bounds[stop]], bounds[text : stop + 1] - first, tests):
                    texts = np.searchsorted(bounds, places + first, "right") - 1
                    for i, place, own in zip(texts.tolist(), (places + first - bounds[texts]).tolist(), owners):
                        spans[i].append((place, place + length))
                        items[i].update(own)
                text = stop
            merged = [merge_spans(own) for own in spans]
            # Byte positions in the text, from the first word's start to the last word's end.
            cuts = [
                [(int(words.starts[bounds[i] + a] - ends[i]), int(words.ends[bounds[i] + b - 1] - ends[i])) for a, b in own]
                for i, own in enumerate(merged)
            ]
            new = {
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "word_spans": pa.array([[{"start": a, "stop": b} for a, b in own] for own in merged], _SPANS),
                "byte_spans": pa.array([[{"start": a, "stop": b} for a, b in own] for own in cuts], _SPANS),
                "items": pa.array([sorted(own) for own in items], pa.list_(pa.string())),
            }
            kept = [n for n in rows.schema.names if n not in new]
            yield pa.record_batch({**{n: rows.column(n) for n in kept}, **new})

    return mark


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every row of ``docs`` where its ``text`` holds windows of ``benchmark`` items (``item_id``, ``text``).

    ``n_words``; ``word_spans`` and ``byte_spans``, the merged places of all
    occurrences in words and in UTF-8 bytes; and ``items``, the ids of the items
    that have one, sorted as strings.  A NULL text has no words.  Windows that
    several items share count for each of them.  Columns of ``docs`` named like
    a result give way to it.
    """
    spark = docs.sparkSession
    spans = "array<struct<start:bigint,stop:bigint>>"
    results = {"n_words": "bigint", "word_spans": spans, "byte_spans": spans, "items": "array<string>"}
    marked = docs.drop(*results)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in marked.schema.fields), *(f"{n} {k}" for n, k in results.items())])
    for name, kind in results.items():
        marked = marked.withColumn(name, F.lit(0).cast(kind) if kind == "bigint" else F.array().cast(kind))
    # A pass takes whole items, by hash, with about PASS_WORDS words; usually one is enough.
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_passes = 1 + size // (6 * PASS_WORDS)
    for number in range(n_passes):
        items = benchmark.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == number).collect()
        if number:
            marked = store_parquet(marked, run_dir(spark, "contamination"))
        marked = marked.mapInArrow(_mark(TestWindows.of([(r["item_id"], r["text"]) for r in items], window)), schema)
    return marked


@carries_other_columns("text")
def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words that belong to an occurrence of a test item's window; the rest of each text stays as it is."""
    found, names = find_contamination(docs, benchmark, window), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("byte_spans").to_pylist()
            texts = batch.column("text").to_pylist()
            for i, own in enumerate(spans):
                if own:
                    raw, at, parts = texts[i].encode(), 0, []
                    for span in own:
                        parts.append(raw[at : span["start"]])
                        at = span["stop"]
                    texts[i] = b"".join([*parts, raw[at:]]).decode()
            yield pa.record_batch({n: pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names})

    return found.select(*names, "byte_spans").mapInArrow(cut, docs.schema)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the words hit by benchmark windows, and the items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("word_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
