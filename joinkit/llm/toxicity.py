"""Toxicity scores from the nearest labelled examples.

Texts are vectors of TF-IDF weights over the 5-byte strings that tell toxic
examples from others (chi-square selection), so that word stems count as well as
words.  Every text gets its exact nearest examples by cosine from an inverted
index.  The index is split into blocks of examples and knows the largest weight
of each string in each block; blocks whose upper bound cannot beat the neighbours
found so far are skipped.  Neighbours vote by similarity, and votes are weighted
so that the balanced sample of examples stands for the share of toxic texts among
all labelled ones.  Labelled texts outside the index then show what a vote is worth:
a logistic curve fitted to them turns votes into probabilities.  The neighbours are
returned as evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.llm.textscan import LETTER_WORDS, text_slices
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

_GRAM = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """examples: labelled texts that are learnt from, at most this many (half of each label).
    calibration: one in so many of them stays out of the index and calibrates its votes.
    strings: strings in the vectors for each example in the index, the most telling first.
    neighbours: examples that vote on a text.
    block: examples in a block of the index.
    """

    examples: int = 5000
    calibration: int = 5
    strings: float = 0.25
    neighbours: int = 15
    block: int = 64


def _grams(data: np.ndarray) -> np.ndarray:
    """The 5-byte string at each place as a number, in lower case with separators as spaces."""
    text = LETTER_WORDS[data].astype(np.uint64)
    grams = np.zeros(max(0, len(text) - _GRAM + 1), np.uint64)
    for i in range(_GRAM):
        grams = (grams << np.uint64(8)) | text[i : i + len(grams)]
    return grams


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each string occurs."""
    for rows, data, ends in text_slices(batches):
        own = [np.unique(_grams(data[a:b])) for a, b in zip(ends[:-1], ends[1:])]
        toxic = np.repeat(rows.column("toxic").to_numpy(zero_copy_only=False), [len(g) for g in own])
        grams, place = np.unique(np.concatenate(own), return_inverse=True)
        n_toxic = np.bincount(place, toxic, len(grams)).astype(np.int64)
        yield pa.record_batch({"gram": grams.view(np.int64), "toxic": n_toxic, "other": np.bincount(place, minlength=len(grams)) - n_toxic})


class Vectorizer:
    """Term counts over chosen strings, for all texts of a slice at once."""

    def __init__(self, grams: np.ndarray):
        self._grams = np.sort(grams)
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._slot(self._grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def __call__(self, data: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the numbers of its strings and how often each occurs."""
        grams = _grams(data)
        places = np.flatnonzero(self._maybe[self._slot(grams)])
        found = np.searchsorted(self._grams, grams[places])
        real = self._grams[np.minimum(found, len(self._grams) - 1)] == grams[places] if len(self._grams) else np.zeros(len(places), bool)
        places, found = places[real], found[real]
        starts, stops = np.searchsorted(places, ends[:-1]), np.searchsorted(places, np.maximum(ends[1:] - _GRAM + 1, ends[:-1]))
        return [np.unique(found[a:b], return_counts=True) for a, b in zip(starts.tolist(), stops.tolist())]


class BlockMaxIndex:
    """Exact nearest neighbours by cosine over sparse vectors, in blocks with upper bounds."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int):
        df = np.bincount(np.concatenate([np.zeros(0, int), *(t for t, _ in vectors)]).astype(int), minlength=n_terms)
        self._idf = np.log((1 + len(vectors)) / (1 + df)) + 1
        self._block = block
        n_blocks = -(-len(vectors) // block)
        self._bounds = np.zeros((n_terms, n_blocks), np.float32)
        self._postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for b in range(n_blocks):
            own = vectors[b * block : (b + 1) * block]
            terms = np.concatenate([np.zeros(0, int), *(t for t, _ in own)])
            weights = np.concatenate([np.zeros(0), *(self.weigh(t, c) for t, c in own)])
            examples = np.repeat(np.arange(len(own)), [len(t) for t, _ in own])
            np.maximum.at(self._bounds[:, b], terms, np.nextafter(weights.astype(np.float32), np.float32(2)))
            # Where each term's postings start, then the postings of all terms in a row.
            order = np.argsort(terms, kind="stable")
            self._postings.append((np.searchsorted(terms[order], np.arange(n_terms + 1)), examples[order], weights[order]))

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights scaled to length 1."""
        weights = (1 + np.log(counts)) * self._idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive cosine, nearest first and ties in order, and their cosines."""
        query = self.weigh(terms, counts)
        bounds = query @ self._bounds[terms]
        best, cosines = np.zeros(0, int), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable").tolist():
            # A tie with the last neighbour may still come earlier in order; the margin covers rounding.
            if bounds[b] <= 0 or (len(best) == k and bounds[b] < cosines[-1] - 1e-6):
                break
            starts, examples, weights = self._postings[b]
            sizes = starts[terms + 1] - starts[terms]
            places = np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            dots = np.bincount(examples[places], np.repeat(query, sizes) * weights[places], self._block)
            found = np.flatnonzero(dots > (max(0.0, cosines[-1] - 1e-6) if len(best) == k else 0.0))
            if not len(found):
                continue
            best, cosines = np.append(best, b * self._block + found), np.append(cosines, np.round(dots[found], 9))
            order = np.lexsort((best, -cosines))[:k]
            best, cosines = best[order], cosines[order]
        return best, cosines


def fit_curve(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best turns ``votes`` (log odds) into the chance that ``toxic`` is 1.

    A penalty draws the curve towards (1, 0), which leaves votes as they are, so
    that few texts change little.  The slope stays positive: no two votes swap.
    """
    sides = np.stack([votes, np.ones(len(votes))], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-sides @ curve))
        slope = sides.T @ (weights * (chance - toxic)) + (curve - [1, 0])
        bend = (sides * (weights * chance * (1 - chance))[:, None]).T @ sides + np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve = curve - step * min(1.0, 1 / max(1e-9, np.abs(step).max()))
        curve[0] = max(curve[0], 0.1)
    return float(curve[0]), float(curve[1])


def _log_odds(score: float | np.ndarray) -> float | np.ndarray:
    score = np.clip(score, 1e-6, 1 - 1e-6)
    return np.log(score / (1 - score))


@dataclass(frozen=True)
class ToxicityModel:
    """Examples with their index.

    ``weights`` of their votes undo the sample's balance; ``unlike`` is the vote on a text without any neighbour.
    ``curve`` turns votes into probabilities.
    """

    vectorizer: Vectorizer
    index: BlockMaxIndex
    ids: list[int | None]
    toxic: np.ndarray
    weights: np.ndarray
    unlike: float
    neighbours: int
    curve: tuple[float, float] = (1.0, 0.0)

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        vote, evidence = self.vote(terms, counts)
        return float(1 / (1 + np.exp(-self.curve[0] * _log_odds(vote) - self.curve[1]))), evidence

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        best, cosines = self.index.nearest(terms, counts, self.neighbours) if len(terms) and len(self.ids) else ([], [])
        if not len(best):
            return self.unlike, []
        votes = cosines * self.weights[best]
        # One vote's worth of doubt goes to what is known without neighbours.
        vote = (float((votes * self.toxic[best]).sum()) + 0.1 * self.unlike) / (float(votes.sum()) + 0.1)
        evidence = [{"doc_id": self.ids[i], "similarity": float(c), "toxic": int(self.toxic[i])} for i, c in zip(best[:3].tolist(), cosines[:3])]
        return vote, evidence


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Learn from the rows of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Examples are the labelled ids with the smallest hashes, up to half of
    ``settings.examples`` for each label.  An id with several labels is toxic if
    one of them says so.  Only the sample's ids are broadcast to find its texts.
    Strings are chosen from the texts in the index alone, so those that calibrate
    the votes are as new to the model as any other text.
    """
    spark = docs.sparkSession
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    halves = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.examples // 2) for y in (0, 1)]
    chosen = halves[0].union(halves[1])
    learnt = store_parquet(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), run_dir(spark, "toxicity-examples"))
    apart = F.pmod(F.xxhash64("text"), F.lit(settings.calibration)) == 0  # copies of a text stay on one side
    sample = learnt.filter(~apart)

    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    a, b = F.col("toxic"), F.col("other")
    both = (a + b).cast("double")
    chi_square = (n0 + n1) * F.pow(a * n0 - b * n1, F.lit(2)) / (both * (n0 + n1 - both) * float(max(1, n0 * n1)))
    telling = (
        sample.mapInArrow(_class_counts, "gram bigint, toxic bigint, other bigint").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(both < n0 + n1).withColumn("chi_square", chi_square)
        .orderBy(F.desc("chi_square"), "gram").limit(math.ceil(settings.strings * (n0 + n1)))
    )
    grams = np.array([r["gram"] for r in telling.collect()], np.uint64)
    vectorizer = Vectorizer(grams)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            found = vectorizer(data, ends)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "toxic": rows.column("toxic"),
                "terms": pa.array([t for t, _ in found], pa.list_(pa.int64())), "counts": pa.array([c for _, c in found], pa.list_(pa.int64())),
            })

    rows = sample.mapInArrow(vectors, "doc_id bigint, toxic int, terms array<bigint>, counts array<bigint>").collect()
    rows.sort(key=lambda r: (r["terms"], r["counts"], r["doc_id"]))  # like vectors share blocks, which keeps the bounds tight
    toxic = np.array([r["toxic"] for r in rows], int)
    share = np.array([totals.get(y, 0) / max(1, sizes.get(y, 0)) for y in (0, 1)])
    weights = share[toxic] / max(1e-9, share.max())
    empty = np.array([not r["terms"] for r in rows], bool)
    unlike = float((weights * toxic)[empty].sum() / weights[empty].sum()) if empty.any() else totals.get(1, 0) / max(1, sum(totals.values()))
    index = BlockMaxIndex([(np.array(r["terms"], int), np.array(r["counts"], int)) for r in rows], len(grams), settings.block)
    model = ToxicityModel(vectorizer, index, [r["doc_id"] for r in rows], toxic, weights, unlike, settings.neighbours)

    judged = score_toxicity(learnt.filter(apart).select("text", "toxic"), model).select("score", "toxic").collect()
    votes, truth = np.array([r["score"] for r in judged], float), np.array([r["toxic"] for r in judged], int)
    share = np.array([totals.get(y, 0) / max(1, int((truth == y).sum())) for y in (0, 1)])
    return replace(model, curve=fit_curve(_log_odds(votes), truth, share[truth] * len(truth) / max(1, sum(totals.values()))))


_EVIDENCE = pa.list_(pa.struct({"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.int32()}))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` (the three nearest examples) to every row of ``docs``.

    Only ``text`` is looked at.  NULL and empty texts, and texts that share no
    telling string with an example, get the score of such examples.  Columns named like a result give way to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            scored = [shared.value.score(*found) for found in shared.value.vectorizer(data, ends)]
            new = [pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], _EVIDENCE)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, "score", "evidence"])

    kept = docs.drop("score", "evidence")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(score, f"{schema}, score double, evidence array<struct<doc_id:bigint,similarity:double,toxic:int>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids, chosen by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )
