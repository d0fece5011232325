"""Code length of texts under context-tree weighting.

A text is read as its words in lower case with one space between them and an end
mark.  Each byte is coded as eight binary decisions.  Every decision has a tree of
contexts, the up to ``DEPTH`` bytes before it; each node holds a Krichevsky-Trofimov
estimate from the training texts, and the weights by which the estimates of all
depths are mixed follow from how well each would have coded those texts.

The trees are never in one place.  Training texts are counted as strings of a
context and the byte after it; strings that end in the same two context bytes
make up a subtree, which one task weighs; only the two topmost levels, of at most
65,000 nodes, are put together on the driver.  What scoring needs is then one
number for each string, the logarithm of its last byte's probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.llm.textscan import SPACED_WORDS, Words, mix, text_slices
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

#: Bytes of context.
DEPTH = 5
#: Strings and words whose values tasks hold at once; larger models are applied in several passes.
PASS_ENTRIES = 8_000_000
_MERGE_AT = 1_500_000
_END = 0
_BITS = 8


def _normalized(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as the model reads them, each after ``DEPTH`` end marks, and where each starts and ends."""
    before = b"\n" * DEPTH
    texts = [before + b" ".join(data[a:b].tobytes().lower().split()) + b"\n" for a, b in zip(ends[:-1], ends[1:])]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _strings(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, and where each text's numbers start and end."""
    strings = np.zeros(max(0, len(data) - DEPTH), np.uint64)
    for i in range(DEPTH + 1):
        strings = (strings << np.uint64(8)) | data[i : i + len(strings)]
    inside = np.ones(len(strings), bool)
    for i in range(DEPTH):
        inside[ends[1:-1] - 1 - i] = False
    # A text's last DEPTH places begin strings that reach into the next text.
    return strings[inside], ends - DEPTH * np.arange(len(ends))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts[:0]


class _Tally:
    """Counts by key, merged whenever many are held."""

    def __init__(self):
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._merged = 0

    def add(self, keys: np.ndarray, training: bool) -> None:
        """Count sorted or unsorted keys; those of held-out texts are known with a count of 0."""
        keys, counts = np.unique(keys, return_counts=True)
        self._parts.append((keys, counts if training else np.zeros_like(counts)))
        if sum(len(k) for k, _ in self._parts) > 2 * self._merged + _MERGE_AT:
            self._merged = len(self.total()[0])

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self._parts) > 1:
            self._parts = [_summed(np.concatenate([k for k, _ in self._parts]), np.concatenate([c for _, c in self._parts]))]
        return self._parts[0] if self._parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _token_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(data, ends, SPACED_WORDS)
    return words.hashes(), words.bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each string and each word occurs in this task's training texts."""
    strings, words = _Tally(), _Tally()
    n_texts = 0
    for rows, data, ends in text_slices(batches):
        held_out = rows.column("held_out").to_numpy(zero_copy_only=False)
        for training in (True, False):
            own = np.flatnonzero(held_out != training)
            if len(own):
                pieces = [data[ends[i] : ends[i + 1]] for i in own]
                text, bounds = _normalized(np.concatenate(pieces), np.cumsum([0, *map(len, pieces)]))
                strings.add(_strings(text, bounds)[0], training)
                if training:
                    words.add(_token_hashes(text, bounds)[0], True)
                    n_texts += len(own)
    for is_word, (keys, counts) in ((False, strings.total()), (True, words.total())):
        for start in range(0, len(keys), 1 << 17):
            part = slice(start, start + (1 << 17))
            yield pa.record_batch({"is_word": np.full(len(keys[part]), is_word), "key": keys[part].view(np.int64), "n": counts[part]})
    if n_texts:
        yield pa.record_batch({"is_word": [True], "key": pa.array([_END], pa.int64()), "n": pa.array([n_texts], pa.int64())})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series from 8 up."""
    x = np.asarray(x, float)
    small = np.ones_like(x)
    for i in range(8):
        small *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(small)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1)


def _weigh(zeros: np.ndarray, ones: np.ndarray, children: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Each node's weighted log probability, and its own share in it against its ``children`` (their summed log probability)."""
    own = log_kt(zeros, ones)
    if children is None:
        return own, np.ones_like(own)
    weighted = np.logaddexp(own, children) - math.log(2)
    return weighted, np.exp(own - math.log(2) - weighted)


class Subtree:
    """The nodes of depth 2 to ``DEPTH`` above strings that end in the same two context bytes.

    ``levels[bit][depth - 2]`` holds, for every string, the number of its node for that bit, and
    the nodes' zeros, ones and own shares; ``top[bit]`` has the depth-2 nodes' weighted log probability.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        self.strings = strings
        byte = (strings & np.uint64(255)).astype(np.int64)
        context = strings >> np.uint64(8)
        self.bits, self.levels, self.top = [], [], []
        for bit in range(_BITS):
            prefix = (byte >> (_BITS - bit)) | (1 << bit)
            value = (byte >> (_BITS - 1 - bit)) & 1
            nodes, children, below = [], None, None
            for depth in range(DEPTH, 1, -1):
                # Nodes of the next depth down tell apart what this depth has to; numbering them is enough.
                near = context & np.uint64((1 << (8 * depth)) - 1)
                keys = near * np.uint64(512) + prefix.astype(np.uint64)
                if below is None:
                    _, first, node = np.unique(keys, return_index=True, return_inverse=True)
                    n = len(first)
                    zeros, ones = np.bincount(node, counts * (1 - value), n), np.bincount(node, counts * value, n)
                else:
                    _, at, parent = np.unique(keys[first], return_index=True, return_inverse=True)
                    n = len(at)
                    zeros, ones, children = np.bincount(parent, zeros, n), np.bincount(parent, ones, n), np.bincount(parent, below, n)
                    node, first = parent[node], first[at]
                below, share = _weigh(zeros, ones, children)
                nodes.append((node, zeros, ones, share))
            self.bits.append(value)
            self.levels.append(nodes[::-1])
            self.top.append((prefix[first], zeros, ones, below))

    def log10_probabilities(self, above: Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> np.ndarray:
        """The probability of each string's last byte; ``above`` gives zeros, ones and shares of the nodes of depth 1 and 0."""
        total = np.zeros(len(self.strings))
        for bit in range(_BITS):
            value = self.bits[bit]
            prefix = ((self.strings & np.uint64(255)).astype(np.int64) >> (_BITS - bit)) | (1 << bit)
            estimate = np.full(len(total), np.nan)
            below = [(zeros[node], ones[node], share[node]) for node, zeros, ones, share in reversed(self.levels[bit])]
            for zeros, ones, share in [*below, *above(self.strings, prefix)]:
                own = (np.where(value == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
                # Depths that no training text has reached have no say.
                mixed = np.where(np.isnan(estimate), own, share * own + (1 - share) * estimate)
                estimate = np.where(zeros + ones > 0, mixed, np.nan)
            total += np.log10(np.where(np.isnan(estimate), 0.5, estimate))
        return total


def _subtree(strings: pa.Table) -> Subtree:
    return Subtree(strings.column("key").to_numpy().astype(np.uint64), strings.column("n").to_numpy().astype(float))


def _top_nodes(strings: pa.Table) -> pa.Table:
    tree = _subtree(strings)
    near = int(tree.strings[0] >> np.uint64(8)) & 255
    prefix, zeros, ones, weighted = (np.concatenate(column) for column in zip(*tree.top))
    return pa.table({"near": np.full(len(prefix), near), "prefix": prefix, "zeros": zeros, "ones": ones, "weighted": weighted})


def string_values(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of the last byte, for counted strings (``key``, ``n``)."""
    near2 = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    nodes = (
        counts.groupBy(near2).applyInArrow(_top_nodes, "near bigint, prefix bigint, zeros double, ones double, weighted double")
        .groupBy("near", "prefix").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("weighted")).toPandas()
    )
    # By last context byte and place in the byte's binary decomposition.
    zeros, ones, children = np.zeros((256, 256)), np.zeros((256, 256)), np.zeros((256, 256))
    at = (nodes["near"].to_numpy(int), nodes["prefix"].to_numpy(int))
    zeros[at], ones[at], children[at] = nodes["zeros"], nodes["ones"], nodes["weighted"]
    weighted, share = _weigh(zeros, ones, children)
    zeros0, ones0 = zeros.sum(0), ones.sum(0)
    share0 = _weigh(zeros0, ones0, np.where(zeros + ones > 0, weighted, 0).sum(0))[1]

    def above(strings: np.ndarray, prefix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        near = (strings >> np.uint64(8)).astype(np.int64) & 255
        return [(zeros[near, prefix], ones[near, prefix], share[near, prefix]), (zeros0[prefix], ones0[prefix], share0[prefix])]

    def values(strings: pa.Table) -> pa.Table:
        tree = _subtree(strings)
        return pa.table({"key": tree.strings.view(np.int64), "value": tree.log10_probabilities(above)})

    return counts.groupBy(near2).applyInArrow(values, "key bigint, value double")


class ValueTable:
    """Values by 64-bit key, looked up for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = max(1, len(keys).bit_length())
        slots = self._slot(keys).astype(np.int32)
        self._starts = np.zeros((1 << self._bits) + 1, np.int32)
        np.cumsum(np.bincount(slots, minlength=1 << self._bits), out=self._starts[1:])
        order = np.argsort(slots, kind="stable")
        del slots
        self._keys, self._values = keys[order], values[order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 for those that are not in the table."""
        out = np.zeros(len(keys), np.float32)
        slots = self._slot(keys)
        places, stops = self._starts[slots], self._starts[slots + 1]
        open_ = np.flatnonzero(places < stops)
        places, stops, keys = places[open_], stops[open_], keys[open_]
        while len(open_):
            hit = self._keys[places] == keys
            out[open_[hit]] = self._values[places[hit]]
            places = places + 1
            more = np.flatnonzero(~hit & (places < stops))
            open_, places, stops, keys = open_[more], places[more], stops[more], keys[more]
        return out


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every ``text`` of ``docs``, learning from the rows where ``held_out`` is false.

    Adds ``held_out``; ``n_tokens`` (words and one end mark) and ``n_known``, those that training texts have;
    ``train_tokens``; ``base_score``, the log10 probability under add-one smoothed word frequencies; ``score``,
    that under the context trees; and ``bits_per_byte``, its code length.  NULL texts are empty: only an end mark.
    Repeated rows count as often as they occur.  Columns named like a result give way to it.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "context-trees")
    results = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    flagged = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))).drop(*results[1:])
    counts = store_parquet(
        flagged.select("text", "held_out").mapInArrow(_count, "is_word boolean, key bigint, n bigint")
        .groupBy("is_word", "key").agg(F.sum("n").alias("n")), f"{folder}/counts"
    )
    train_tokens, distinct = counts.filter("is_word").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    values = store_parquet(
        string_values(counts.filter("NOT is_word").select("key", "n")).select(F.lit(False).alias("is_word"), "key", "value")
        .union(counts.filter("is_word").select("is_word", "key", F.log10(F.col("n") + 1.0))), f"{folder}/values"
    )
    n_passes = max(1, math.ceil(values.count() / PASS_ENTRIES))
    scored = flagged.select("*", F.lit(0).cast("bigint").alias("n_known"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    kinds = {"n_tokens": "bigint", "n_bytes": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in flagged.schema.fields), *(f"{n} {k}" for n, k in kinds.items())])
    for number in range(n_passes):
        own = values.filter(F.pmod("key", F.lit(n_passes)) == number)
        tables = {}
        for is_word in (False, True):
            part = own.filter(F.col("is_word") == is_word).select("key", F.col("value").cast("float")).toArrow()
            tables[is_word] = ValueTable(part.column("key").to_numpy().view(np.uint64), part.column("value").to_numpy())
        if number:
            scored = store_parquet(scored, f"{folder}/scored-{number}")
        scored = scored.mapInArrow(_add_scores(spark.sparkContext.broadcast(tables)), schema)
    smoothing = math.log10(train_tokens + distinct + 1)
    return scored.select(
        *(c for c in flagged.columns), "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") - F.col("n_tokens") * smoothing).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _add_scores(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each text's share of the strings and words in the broadcast tables."""

    def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(values) + 1)
        np.cumsum(values, dtype=float, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, words = shared.value[False], shared.value[True]
        end = float(words(np.array([_END], np.uint64))[0])
        for rows, data, ends in text_slices(batches):
            text, bounds = _normalized(data, ends)
            keys, starts = _strings(text, bounds)
            hashes, word_bounds = _token_hashes(text, bounds)
            known = words(hashes)
            new = {
                "n_tokens": np.diff(word_bounds) + 1,
                "n_bytes": np.diff(starts),
                "n_known": rows.column("n_known").to_numpy() + totals(known > 0, word_bounds).astype(np.int64) + int(end > 0),
                "base_score": rows.column("base_score").to_numpy() + totals(known, word_bounds) + end,
                "score": rows.column("score").to_numpy() + totals(strings(keys), starts),
            }
            yield pa.record_batch({**{n: rows.column(n) for n in rows.schema.names if n not in new}, **new})

    return add


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of the ids, chosen by checksum, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2).drop("text")
