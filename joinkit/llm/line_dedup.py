"""Take out lines that repeat across documents, with an index of lines that grows by batches.

The index holds 64-bit hashes of lines in runs, each sorted by hash and stored in
buckets, so runs are merged and looked up bucket by bucket without a shuffle.  A
run knows for each line in how many documents it was found (up to the number that
makes it a repeated line) and the last of them.  A new batch looks its lines up in
the runs, leaves out those about which nothing is left to learn, and adds the rest
as a run of its own.  When enough runs have gathered on a level they are merged
into one on the next, so a line is rewritten only as often as there are levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.llm.bitmap import split_by_keys
from joinkit.llm.textscan import SPACE, SPACED_WORDS, RangeHasher, text_slices
from joinkit.operators.partitioning import write_bucketed
from joinkit.session import run_dir, unique_table_name
from joinkit.sources.tables import read_table, store_parquet


@dataclass(frozen=True)
class LineSettings:
    """min_chars: lines with fewer characters, white space around them not counted, always stay.
    min_documents: documents that have to hold a line before it is taken out.
    batches: parts in which a table of documents is added to a new index.
    runs: runs on a level that are merged into one.
    """

    min_chars: int = 20
    min_documents: int = 3
    batches: int = 4
    runs: int = 3


def _lines(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, its line break not included, and each text's first line."""
    breaks = np.flatnonzero(data == 10)
    stops = np.sort(np.concatenate([breaks, ends[1:]]), kind="stable")
    # A text that ends in a line break has an empty last line; texts start after the end of the one before.
    first = np.searchsorted(breaks, ends[:-1]) + np.arange(len(ends) - 1)
    starts = np.zeros(len(stops), np.int64)
    starts[1:] = stops[:-1] + 1
    starts[first] = ends[:-1]
    return starts, stops, np.append(first, len(stops))


def _line_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lines without white space around them and in lower case, and which of them are long enough."""
    text = SPACED_WORDS[data]
    visible = np.flatnonzero(text != SPACE)
    first, last = np.searchsorted(visible, starts), np.searchsorted(visible, stops)
    some = last > first
    begin, end = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    begin[some], end[some] = visible[first[some]], visible[last[some] - 1] + 1
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    # White space inside a line counts as it is.
    return RangeHasher(np.where(text == SPACE, data, text))(begin, end), chars[end] - chars[begin] >= min_chars


def _hash_lines(settings: LineSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each long enough line of each document once."""
        for rows, data, ends in text_slices(batches):
            starts, stops, first = _lines(data, ends)
            hashes, long_enough = _line_hashes(data, starts, stops, settings.min_chars)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))[long_enough]
            hashes = hashes[long_enough].view(np.int64)
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            ids = rows.column("doc_id").take(pa.array(owner[new]))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new]), ids], ["line", "doc_id"])

    return run


class LineIndex:
    """Runs of line hashes on levels.  ``folder`` is the index's own, on storage that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str, settings: LineSettings = LineSettings()):
        self._spark, self._folder, self._settings = spark, folder, settings
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _store(self, run: DataFrame) -> str:
        name = unique_table_name("line_run")
        return write_bucketed(run, name, "line", self._buckets, f"{self._folder}/{name}", cluster_files=1)

    def _merged(self, names: list[str]) -> DataFrame:
        """Several runs as one; lines meet bucket by bucket."""
        enough = F.lit(self._settings.min_documents)

        def merge(one: DataFrame, other: DataFrame) -> DataFrame:
            both = one.alias("a").join(other.alias("b").hint("merge"), "line", "full")
            count = F.coalesce("a.documents", F.lit(0)) + F.coalesce("b.documents", F.lit(0))
            return both.select("line", F.least(enough, count).alias("documents"), F.greatest("a.last", "b.last").alias("last"))

        return reduce(merge, [self._spark.table(name) for name in names])

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``line``, ``doc_id``); a document's lines have to come in one batch."""
        enough = F.lit(self._settings.min_documents)
        new = lines.groupBy("line").agg(F.least(enough, F.count(F.lit(1))).cast("int").alias("documents"), F.max("doc_id").alias("last"))
        for name in [name for level in self.levels for name in level]:
            # The batch can't change what is known of a line that is repeated already and also found in a later document.
            known = self._spark.table(name).filter(F.col("documents") >= enough).alias("known")
            nothing_new = (F.col("new.line") == F.col("known.line")) & (F.col("new.last") <= F.col("known.last"))
            new = new.alias("new").join(known.hint("merge"), nothing_new, "left_anti")
        run, level = self._store(new), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self._settings.runs:
                return
            run, self.levels[level] = self._store(self._merged(self.levels[level])), []
            level += 1

    def repeated(self) -> DataFrame:
        """Lines (``line``) found in enough documents, and the ``last`` of these."""
        return self._merged([name for level in self.levels for name in level]).filter(F.col("documents") >= self._settings.min_documents).select("line", "last")


_CUT = [("text", pa.string(), "string"), ("n_lines", pa.int64(), "bigint"), ("n_dropped", pa.int64(), "bigint")]


def _cut_lines(settings: LineSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts without the lines whose hashes come with them."""
        for rows, data, ends in text_slices(batches):
            starts, stops, first = _lines(data, ends)
            dropped = rows.column("dropped")
            gone = np.zeros(len(starts), bool)
            if dropped.null_count < len(dropped):
                hashes, long_enough = _line_hashes(data, starts, stops, settings.min_chars)
                for i in np.flatnonzero(dropped.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    own = slice(first[i], first[i + 1])
                    gone[own] = long_enough[own] & np.isin(hashes[own].view(np.int64), dropped[i].values.to_numpy())
            texts = []
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                if gone[a:b].any():
                    kept = np.flatnonzero(~gone[a:b]) + a
                    texts.append("\n".join(bytes(data[x:y]).decode() for x, y in zip(starts[kept].tolist(), stops[kept].tolist())))
                else:
                    texts.append(bytes(data[ends[i] : ends[i + 1]]).decode())
            n_dropped = np.add.reduceat(gone.astype(np.int64), first[:-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(first)), pa.array(n_dropped)],
                ["doc_id", *(name for name, _, _ in _CUT)],
            )

    return run


def cut_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) without lines that many documents share.

    Lines are compared in lower case (A to Z) and without ASCII white space around
    them.  One that is long enough and found in enough documents loses all its
    places, except in the document with the largest ``doc_id`` that holds it.  The
    result has one row for each row of ``docs``: ``doc_id``, the shortened
    ``text``, and how many lines it had (``n_lines``) and lost (``n_dropped``).

    A NULL text is one empty line.  Rows that repeat a ``doc_id`` are one document
    when documents are counted, and so are those without one, which come before all
    others.  Other columns are ignored; an empty table gives an empty one.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "line-dedup")
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(settings.batches)).cast("int")
    # Hashed once; batches and the last step read their lines from here.
    lines = store_parquet(
        docs.mapInArrow(_hash_lines(settings), f"line bigint, doc_id {kind}").withColumn("part", part), f"{folder}/lines", partition_by="part"
    )
    index = LineIndex(spark, f"{folder}/runs", settings)
    for batch in range(settings.batches):
        index.add(lines.filter(F.col("part") == batch).select("line", "doc_id").distinct())

    repeated = store_parquet(index.repeated(), f"{folder}/repeated").alias("r")
    found = lines.alias("l").join(repeated, F.col("l.line") == F.col("r.line"))
    losing = found.filter(~F.col("l.doc_id").eqNullSafe(F.col("r.last"))).select("l.doc_id", "l.line")
    losing = store_parquet(losing.groupBy("doc_id").agg(F.collect_set("line").alias("dropped")), f"{folder}/losing")
    touched, untouched = split_by_keys(docs, losing, "doc_id")
    # The lists grow with the documents, so this join goes the same way at every size.
    with_lines = touched.alias("d").join(losing.alias("x").hint("merge"), F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")), "left").select("d.doc_id", "d.text", "x.dropped")
    every = with_lines.union(untouched.withColumn("dropped", F.lit(None).cast("array<bigint>")))
    return every.mapInArrow(_cut_lines(settings), f"doc_id {kind}, " + ", ".join(f"{name} {kind}" for name, _, kind in _CUT))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what stays."""
    cut = cut_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
