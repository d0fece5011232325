"""Quality rules: repetition and symbol counts, and how far a text's make-up strays from its language.

A text is compared with reference histograms of its language, taken from the
collection: the shares of character classes, and the shares of the language's
most common words.  The distance is the Jensen-Shannon distance (base 2, so 0
to 1).  A text is rejected when it is too far on either histogram.  Short texts
have noisy histograms, so they are not judged by them.

A text without any common word is at a moderate distance, as most words of
ordinary texts are not common ones either.  So a lack of common words is judged
on its own, by their share of the text relative to their share of the language.

A label that few documents carry is often wrong, and would make its documents
their own measure.  Only languages with enough documents and words become
references; texts of other languages, and those without a label, are kept if
they fit any reference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinkit.llm.carry import carries_other_columns
from joinkit.llm.textscan import SPACE, Words, mix, run_hashes, text_slices
from joinkit.sources.tables import read_table

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Words as they stand: runs of anything but ASCII white space, in their own case.
_WORDS = np.where(_IS_SPACE, SPACE, np.arange(256)).astype(np.uint8)
#: Bytes that begin a character of a word; UTF-8 continuation bytes do not.
_OPENS_CHARACTER = ~_IS_SPACE & (np.arange(256) & 0xC0 != 0x80)
#: Long texts are looked at in pieces of about so many bytes.
_PIECE_BYTES = 1 << 18
_CLASSES = ["lower", "upper", "digit", "space", "line end", "stop", "quote", "symbol", "beyond ASCII"]


@dataclass(frozen=True)
class QualityRules:
    """Limits of the quality rules.

    min_words: texts with fewer words fail.
    max_repeat_percent: a larger share of words in repeated 3-word windows fails.
    min_judged_words: shorter texts are not compared with the language references.
    common_words: words in each language's reference.
    min_reference_documents, min_reference_words: languages with less text get no reference.
    max_character_distance, max_word_distance: Jensen-Shannon distance to the
    reference beyond which a text is rejected.
    min_common_ratio: a text is rejected whose share of common words, divided by the reference's share, is smaller.
    min_expected_common: the ratio is judged only if a text of this length should have so many common words;
    languages written without spaces have few.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_judged_words: int = 50
    common_words: int = 40
    min_reference_documents: int = 10
    min_reference_words: int = 1000
    max_character_distance: float = 0.3
    max_word_distance: float = 0.44
    min_common_ratio: float = 0.15
    min_expected_common: int = 10


def _byte_classes() -> np.ndarray:
    """The character class of each byte value; UTF-8 continuation bytes get a number past the classes."""

    def class_of(b: int) -> int:
        if b >= 128:
            return len(_CLASSES) if b < 192 else 8
        c = chr(b)
        if c.isalnum():
            return 0 if c.islower() else 1 if c.isupper() else 2
        return 3 if c in " \t" else 4 if c in "\n\r\v\f" else 5 if c in ".,;:!?" else 6 if c in "'\"()-" else 7

    return np.array([class_of(b) for b in range(256)], np.uint8)


_BYTE_CLASSES = _byte_classes()
_CLASS_SIZES = [f"n{c}" for c in range(len(_CLASSES))]
_SIZES = [*_CLASS_SIZES, "n_words", "n_documents"]


def text_pieces(text: np.ndarray) -> Iterator[np.ndarray]:
    """A text in pieces that end before white space, so that no word is cut."""
    start = stop = 0
    while start < len(text):
        stop = min(stop + _PIECE_BYTES, len(text))
        spaces = np.flatnonzero(_IS_SPACE[text[stop : stop + _PIECE_BYTES]])
        if stop == len(text) or len(spaces):
            stop += int(spaces[0]) if len(spaces) else 0
            yield text[start:stop]
            start = stop


def _class_counts(text: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(_CLASSES) + 1, np.int64)
    for piece in text_pieces(text):
        counts += np.bincount(_BYTE_CLASSES[piece], minlength=len(counts))
    return counts[: len(_CLASSES)]


def _language_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Characters of each class, words, and documents with words by language, summed over the task."""
    totals: dict[str | None, np.ndarray] = {}
    for rows, data, ends in text_slices(batches):
        n_words = np.diff(Words(data, ends, _WORDS).bounds)
        for i, lang in enumerate(rows.column("lang").to_pylist()):
            counts = np.append(_class_counts(data[ends[i] : ends[i + 1]]), [n_words[i], n_words[i] > 0])
            totals[lang] = totals.get(lang, 0) + counts
    yield pa.record_batch({"lang": pa.array(list(totals), pa.string())} | {
        name: pa.array([int(t[c]) for t in totals.values()], pa.int64()) for c, name in enumerate(_SIZES)
    })


class LanguageReferences:
    """Shares of character classes and of common words, a row for each language.

    The last column of ``word_shares`` is the share of all other words.
    """

    def __init__(
        self, languages: list[str | None], class_counts: list[list[int]], word_counts: list[dict[str, int]], sizes: list[int], common_words: int
    ):
        self.rows = {lang: slice(row, row + 1) for row, lang in enumerate(languages) if lang is not None}
        counts = np.array(class_counts, float).reshape(-1, len(_CLASSES))
        self.class_shares = counts / counts.sum(1, keepdims=True).clip(1)
        self.vocabulary = {w.encode(): i for i, w in enumerate(sorted({w for c in word_counts for w in c}))}
        # Places beyond a language's own words point past the vocabulary, where every count is 0.
        self.places = np.full((len(sizes), common_words), len(self.vocabulary))
        self.word_shares = np.zeros((len(sizes), common_words + 1))
        for row, (own, size) in enumerate(zip(word_counts, sizes)):
            for column, (word, n) in enumerate(own.items()):
                self.places[row, column] = self.vocabulary[word.encode()]
                self.word_shares[row, column] = n / size
        self.word_shares[:, -1] = 1 - self.word_shares.sum(1)

    def judge(self, text: np.ndarray, n_words: int, lang: str | None, rules: QualityRules) -> tuple[bool, float, float, float]:
        """Whether a text of ``n_words`` words fits its language, its distances by character classes and by common words, and its ratio of common words.

        A text whose language has no reference is held against all of them, and the one that it fits best counts.
        """
        rows = self.rows.get(lang, slice(None))
        classes = _class_counts(text)
        counts = np.zeros(len(self.vocabulary) + 1)
        for piece in text_pieces(text):
            words = piece.tobytes().decode().lower().encode().split()
            for word, n in Counter(filter(self.vocabulary.__contains__, words)).items():
                counts[self.vocabulary[word]] += n
        own = counts[self.places[rows]]
        shares = np.column_stack([own, n_words - own.sum(1)]) / n_words
        by_class = jensen_shannon_distance(classes / classes.sum(), self.class_shares[rows])
        by_word = jensen_shannon_distance(shares, self.word_shares[rows])
        expected = n_words * (1 - self.word_shares[rows, -1])
        ratio = own.sum(1) / expected
        fits = (by_class <= rules.max_character_distance) & (by_word <= rules.max_word_distance)
        fits &= (ratio >= rules.min_common_ratio) | (expected < rules.min_expected_common)
        best = np.lexsort((by_class + by_word, ~fits))[0]
        return bool(fits[best]), float(by_class[best]), float(by_word[best]), float(ratio[best])


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance between distributions along the last axis, from 0 (equal) to 1 (disjoint)."""
    p, q = np.broadcast_arrays(p, q)
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(a > 0, middle, 1)), 0).sum(-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> LanguageReferences:
    """Histograms of each language (column ``lang``) with enough text, over all its texts.

    Spark counts every word and character; only the references, ``common_words``
    + classes numbers for each language, reach the driver.
    """
    enough = (F.col("n_words") >= max(1, rules.min_reference_words)) & (F.col("n_documents") >= rules.min_reference_documents)
    sizes = (
        docs.select("lang", "text").mapInArrow(_language_sizes, "lang string, " + ", ".join(f"{c} bigint" for c in _SIZES))
        .groupBy("lang").agg(*(F.sum(c).alias(c) for c in _SIZES))
        .filter(enough).orderBy(F.desc("n_words"), "lang").collect()
    )
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (
        docs.select("lang", F.explode(F.split(F.lower("text"), "[ \\x09-\\x0D]+")).alias("word")).filter("word != ''")
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= rules.common_words)
    )
    judged = docs.sparkSession.createDataFrame([(r["lang"],) for r in sizes], "judged string")
    words: dict[str | None, dict[str, int]] = {r["lang"]: {} for r in sizes}
    for r in common.join(F.broadcast(judged), F.col("lang").eqNullSafe(F.col("judged"))).orderBy("place").collect():
        words[r["lang"]][r["word"]] = r["n"]
    return LanguageReferences(
        [r["lang"] for r in sizes], [[r[c] for c in _CLASS_SIZES] for r in sizes], [words[r["lang"]] for r in sizes],
        [r["n_words"] for r in sizes], rules.common_words,
    )


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of each text's first word; a text that is a slice of its own is hashed in pieces."""
    if len(ends) > 2:
        words = Words(data, ends, _WORDS)
        return words.hashes(), words.bounds
    hashes = np.concatenate([np.zeros(0, np.uint64), *(Words(piece, np.array([0, len(piece)]), _WORDS).hashes() for piece in text_pieces(data))])
    return hashes, np.array([0, len(hashes)])


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text its words in 3-word windows that the text has twice or more."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint32), np.diff(bounds))
    windows = run_hashes(hashes, 3)
    inside = text[: len(windows)] == text[2:]
    # The text's number goes into the hash, so that windows only meet those of their own text.
    windows = mix(windows + text[: len(windows)])
    ordered = np.sort(windows[inside])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes), bool)
    if len(repeated):
        found = np.flatnonzero(inside & (repeated[np.minimum(np.searchsorted(repeated, windows), len(repeated) - 1)] == windows))
        for place in range(3):
            covered[found + place] = True
    return np.bincount(text[covered], minlength=len(bounds) - 1)


def _duplicate_lines(text: np.ndarray) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = np.fromiter((hash(line[0]) for line in re.finditer(rb"[^\n]+", text) if not line[0].isspace()), np.int64)
    return len(lines) - len(np.unique(lines))


def text_counts(data: np.ndarray, ends: np.ndarray) -> dict[str, list[int]]:
    """Counts that the basic rules use, for every text of a slice, over its words (runs of anything but ASCII white space)."""
    hashes, bounds = _word_hashes(data, ends)
    opens, symbols = _OPENS_CHARACTER[data], _IS_SYMBOL[data]
    spans = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
    return {
        "n_words": np.diff(bounds).tolist(),
        "word_chars": [int(np.count_nonzero(opens[a:b])) for a, b in spans],
        "n_symbols": [int(np.count_nonzero(symbols[a:b])) for a, b in spans],
        "n_dup_lines": [_duplicate_lines(data[a:b]) for a, b in spans],
        "n_repeat_words": _repeated_words(hashes, bounds).tolist(),
    }


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = ["character_distance", "word_distance", "common_word_ratio"]
_VERDICT = (
    ", ".join(f"{c} bigint" for c in _COUNTS)
    + ", base_failed boolean, kept boolean, character_distance double, word_distance double, common_word_ratio double"
)


def _judge(references: LanguageReferences, rules: QualityRules) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in text_slices(batches):
            out: dict[str, list] = text_counts(data, ends) | {c: [] for c in ["base_failed", "kept", *_MEASURES]}
            for i, lang in enumerate(rows.column("lang").to_pylist()):
                n = out["n_words"][i]
                failed = n < rules.min_words or 100 * out["n_repeat_words"][i] > rules.max_repeat_percent * n
                near, *measures = True, None, None, None
                if n >= max(1, rules.min_judged_words) and len(references.word_shares):
                    near, *measures = references.judge(data[ends[i] : ends[i + 1]], n, lang, rules)
                for name, value in zip(["base_failed", "kept", *_MEASURES], [failed, not failed and near, *measures]):
                    out[name].append(value)
            types = [pa.int64()] * len(_COUNTS) + [pa.bool_()] * 2 + [pa.float64()] * len(_MEASURES)
            judged = [pa.array(out[name], kind) for name, kind in zip(out, types)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *judged], [*rows.schema.names, *out])

    return judge


def apply_quality_rules(docs: DataFrame, rules: QualityRules = QualityRules(), keep: list[str] | None = None) -> DataFrame:
    """Judge every text of ``docs`` (columns ``text`` and ``lang``): counts, distances and whether it is kept.

    Returns the columns ``keep`` (all by default) followed by the verdict; a
    column of ``docs`` that has a verdict column's name gives way to it.  A NULL
    text counts as empty and fails.  Distances and ratio are NULL for texts too short to
    judge, and for all texts where no language has enough text for a reference.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    judge = _judge(language_references(docs, rules), rules)
    names = [c for c in (keep or docs.columns) if f" {c} " not in f" {_VERDICT.replace(',', ' ')} "]
    read = [c for c in ("text", "lang") if c not in names]
    carried = docs.select(*names, *read)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema.fields)
    judged = carried.mapInArrow(judge, f"{schema}, {_VERDICT}")
    return judged.drop(*read)


@carries_other_columns("text", "lang")
def keep_good_texts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    return apply_quality_rules(docs, rules).filter("kept").select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and verdict of every document."""
    judged = apply_quality_rules(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *_COUNTS, "base_failed", "kept", *_MEASURES)
