"""Rank documents for many queries with Block-Max MaxScore over an index in shards.

A task packs the documents that it reads into shards of bounded size.  A shard has
a posting list for each term of the queries: the documents that hold it and how
often, as differences in the fewest bytes, in blocks whose highest frequency and
shortest document are known without unpacking them.

A shard is searched window by window.  Once a query has enough results, the score
of the last one is a bar: the lists with the lowest upper bounds, which together
stay under it, can't bring a document into the result and are not essential.
Candidates come from the essential lists alone.  They are then looked up in the
others, highest bound first, as long as the block's own bound keeps them above the
bar; the blocks of rejected candidates are never unpacked.  The best documents of
all shards are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinkit.llm.textscan import LETTER_WORDS, Words, text_slices
from joinkit.session import run_dir
from joinkit.sources.tables import read_table, store_parquet

#: Bits in the table of query terms that every task gets: half a megabyte, whatever the number of queries.
FILTER_BITS = 1 << 22


@dataclass(frozen=True)
class SearchSettings:
    """results: documents returned for each query.
    shard_bytes: text in a shard; a longer document is a shard of its own.
    block: postings in a block.
    window: documents whose scores are added up at once.
    queries: queries that are looked up in a shard together.
    """

    results: int = 20
    shard_bytes: int = 16 << 20
    block: int = 64
    window: int = 2048
    queries: int = 1000


def term_weight(n_docs: int, df: np.ndarray) -> np.ndarray:
    """The weight of terms held by ``df`` of all documents."""
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)


def length_norm(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """How much a document's length counts against it: 100 at the average length."""
    return 75 + 25 * lengths * n_docs // max(n_terms, 1)


def frequency_score(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """The part of a score that comes from a term's frequency in a document."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


# ---- index


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the hashes of all their terms, and where each row's terms start and end."""
    for rows, data, ends in text_slices(batches):
        words = Words(data, ends, LETTER_WORDS)
        yield rows, words.hashes().view(np.int64), words.bounds


def _smallest(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


@dataclass
class PostingList:
    """One term's documents in a shard.  ``first`` has each block's first document."""

    first: np.ndarray
    steps: np.ndarray
    frequencies: np.ndarray
    most: np.ndarray
    shortest: np.ndarray

    @staticmethod
    def pack(docs: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray, block: int) -> PostingList:
        at = np.arange(0, len(docs), block)
        steps = np.diff(docs, prepend=0)
        steps[at] = 0
        return PostingList(docs[at], _smallest(steps), _smallest(frequencies), np.maximum.reduceat(frequencies, at), np.minimum.reduceat(lengths[docs], at))

    def unpack(self, start: int, stop: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and frequencies of some neighbouring blocks."""
        steps = self.steps[start * block : stop * block].astype(np.int64).cumsum()
        blocks = np.arange(len(steps)) // block
        return self.first[start + blocks] + steps - steps[blocks * block], self.frequencies[start * block : stop * block].astype(np.int64)


_INDEX = "shard bigint, term bigint, n_docs bigint, n_terms bigint, parts array<binary>, doc_ids array<{id}>"


def _encode(values: np.ndarray) -> bytes:
    return np.uint8(values.dtype.itemsize).tobytes() + values.tobytes()


def _decode(part: bytes) -> np.ndarray:
    return np.frombuffer(part, np.dtype(f"u{part[0]}"), offset=1)


def _build_shards(wanted: np.ndarray, settings: SearchSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``wanted`` marks the hashes (modulo its size) that query terms have."""

    def shard(number: int, ids: list[pa.Array], terms: list[np.ndarray], docs: list[np.ndarray], lengths: np.ndarray) -> pa.RecordBatch:
        """A row with the documents, then one for each term."""
        term, doc = np.concatenate(terms), np.concatenate(docs)
        order = np.lexsort((doc, term))
        term, doc = term[order], doc[order]
        new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))[: len(term)])
        term, doc, tf = term[new], doc[new], np.diff(np.append(new, len(term)))
        starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
        parts = [[_encode(_smallest(lengths))]]
        for a, b in zip(starts.tolist(), np.append(starts[1:], len(term)).tolist()):
            packed = PostingList.pack(doc[a:b], tf[a:b], lengths, settings.block)
            parts.append([_encode(_smallest(v)) for v in (packed.first, packed.steps, packed.frequencies, packed.most, packed.shortest)])
        doc_ids = pa.concat_arrays(ids)
        n = len(parts)
        n_docs = np.append((lengths > 0).sum(), np.diff(np.append(starts, len(term))))
        offsets = np.full(n + 1, len(doc_ids), np.int32)
        offsets[0] = 0
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n, number)),
                pa.array(np.append(0, term[starts]), mask=np.arange(n) == 0),
                pa.array(n_docs.astype(np.int64)),
                pa.array(np.append(lengths.sum(), np.zeros(n - 1)).astype(np.int64)),
                pa.array(parts, pa.list_(pa.binary())),
                pa.ListArray.from_arrays(pa.array(offsets), doc_ids),
            ],
            ["shard", "term", "n_docs", "n_terms", "parts", "doc_ids"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, terms, docs, lengths, size, n = [], [], [], [], 0, 0
        for rows, hashes, bounds in _terms(batches):
            ids.append(rows.column("doc_id"))
            lengths.append(np.diff(bounds))
            kept = np.flatnonzero(wanted[hashes & (FILTER_BITS - 1)])
            terms.append(hashes[kept])
            docs.append(n + np.searchsorted(bounds, kept, "right") - 1)
            n += rows.num_rows
            size += rows.column("text").nbytes
            if size >= settings.shard_bytes:
                yield shard(number, ids, terms, docs, np.concatenate(lengths))
                number += 1
                ids, terms, docs, lengths, size, n = [], [], [], [], 0, 0
        if ids:
            yield shard(number, ids, terms, docs, np.concatenate(lengths))

    return run


# ---- search


class Shard:
    """The documents of a shard with the posting lists that some queries need."""

    def __init__(self, doc_ids: np.ndarray, norms: np.ndarray, lists: list[PostingList], norm_of: Callable[[np.ndarray], np.ndarray], settings: SearchSettings):
        self._doc_ids, self._norms, self._lists, self._settings = doc_ids, norms, lists, settings
        self._bounds = [frequency_score(own.most, norm_of(own.shortest)) for own in lists]
        self.unpacked = 0

    def _postings(self, number: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and frequency scores of some neighbouring blocks."""
        self.unpacked += stop - start
        docs, tf = self._lists[number].unpack(start, stop, self._settings.block)
        return docs, frequency_score(tf, self._norms[docs])

    def search(self, lists: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best documents for a query and their scores; ``weights`` are those of the query's lists."""
        most = np.array([self._bounds[i].max() for i in lists]) * weights
        order = np.argsort(most, kind="stable")
        lists, weights, most = lists[order], weights[order], most[order]
        # What a list and all those with lower bounds can add together.
        together = most.cumsum()
        best, scores, bar = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for start in range(0, len(self._doc_ids), self._settings.window):
            stop = min(start + self._settings.window, len(self._doc_ids))
            essential = int(np.searchsorted(together, bar, "left"))
            if essential == len(lists):
                break
            totals = np.zeros(stop - start, np.int64)
            for i in range(essential, len(lists)):
                first = self._lists[lists[i]].first
                a, b = max(0, int(np.searchsorted(first, start, "right")) - 1), int(np.searchsorted(first, stop, "left"))
                if a < b:
                    docs, parts = self._postings(lists[i], a, b)
                    inside = slice(*np.searchsorted(docs, (start, stop)))
                    totals[docs[inside] - start] += weights[i] * parts[inside]
            found = np.flatnonzero(totals)
            found, totals = found + start, totals[found]
            for i in range(essential - 1, -1, -1):
                found, totals = self._add(int(lists[i]), weights[i], found, totals, bar, together[i - 1] if i else 0, together[i])
            best, scores = np.append(best, found), np.append(scores, totals)
            order = np.lexsort((self._doc_ids[best], -scores))[: self._settings.results]
            best, scores = best[order], scores[order]
            if len(best) == self._settings.results:
                bar = int(scores[-1])
        return best, scores

    def _add(self, number: int, weight: int, found: np.ndarray, totals: np.ndarray, bar: int, rest: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that can still reach the bar, with what one list adds to their scores."""
        hopeful = totals + most >= bar
        found, totals = found[hopeful], totals[hopeful]
        if not len(found):
            return found, totals
        blocks = np.searchsorted(self._lists[number].first, found, "right") - 1
        hopeful = totals + np.where(blocks >= 0, weight * self._bounds[number][blocks], 0) + rest >= bar
        found, totals, blocks = found[hopeful], totals[hopeful], blocks[hopeful]
        at = np.flatnonzero(np.diff(blocks, prepend=-1))
        for a, b in zip(at.tolist(), np.append(at[1:], len(blocks)).tolist()):
            docs, parts = self._postings(number, blocks[a], blocks[a] + 1)
            place = np.minimum(np.searchsorted(docs, found[a:b]), len(docs) - 1)
            totals[a:b] += np.where(docs[place] == found[a:b], weight * parts[place], 0)
        return found, totals


def _search_shard(n_docs: int, n_terms: int, settings: SearchSettings):
    def norm_of(lengths: np.ndarray) -> np.ndarray:
        return length_norm(lengths.astype(np.int64), n_docs, n_terms)

    def run(rows: pa.Table) -> pa.Table:
        """The best documents of one shard for some queries."""
        rows = rows.combine_chunks()
        whole = rows.filter(rows.column("term").is_null())
        doc_ids = whole.column("doc_ids")[0].values
        norms = norm_of(_decode(whole.column("parts")[0][0].as_py()))
        terms = rows.filter(rows.column("term").is_valid())
        lists = [PostingList(*(_decode(part).astype(np.int64) if i in (0, 3, 4) else _decode(part) for i, part in enumerate(parts))) for parts in terms.column("parts").to_pylist()]
        weights = term_weight(n_docs, terms.column("df").to_numpy())
        # Ids are compared by their rank, so they may be of any type; those without one come last.
        rank = np.empty(len(doc_ids), np.int64)
        rank[pc.sort_indices(doc_ids).to_numpy()] = np.arange(len(doc_ids))
        shard = Shard(rank, norms, lists, norm_of, settings)

        uses = terms.column("uses").combine_chunks()
        owner = np.repeat(np.arange(len(lists)), uses.value_lengths().to_numpy())
        flat = uses.flatten()
        query, times = flat.field("item").dictionary_encode("encode"), flat.field("times").to_numpy()
        number = query.indices.to_numpy()
        order = np.argsort(number, kind="stable")
        results = []
        for item, own in enumerate(np.split(order, np.flatnonzero(np.diff(number[order])) + 1)):
            best, scores = shard.search(owner[own], times[own] * weights[owner[own]])
            results.append((np.full(len(best), item), best, scores))
        item, best, scores = (np.concatenate(column) for column in zip(*results))
        return pa.table({"item_id": query.dictionary.take(pa.array(item)), "doc_id": doc_ids.take(pa.array(best)), "score": scores})

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, hashes, bounds in _terms(batches):
        owner = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
        yield pa.RecordBatch.from_arrays([rows.column("item_id").take(pa.array(owner)), pa.array(hashes)], ["item", "term"])


def rank_documents(docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The documents of ``docs`` (``doc_id``, ``text``) that match each query of ``items`` (``item_id``, ``text``) best.

    Terms are runs of ASCII letters and digits and of all other characters from
    U+0080 on, A to Z in lower case.  A document's score adds up, over the query's
    terms with repeats, the term's weight (the rarer, the higher) times a part that
    grows with its frequency and shrinks with the document's length, all in whole
    numbers.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores are ranked by ``doc_id``, and documents without a common term are left out.

    NULL and empty texts hold no term.  Rows that repeat a ``doc_id`` are documents
    of their own.  Rows that repeat an item are one query; different texts under
    one ``item_id`` are one query of all their terms.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "ranked-search")
    doc_kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))
    terms = items.select("item_id", "text").distinct().mapInArrow(_query_terms, f"item {item_kind}, term bigint")
    terms = store_parquet(terms.groupBy("item", "term").agg(F.count(F.lit(1)).alias("times")), f"{folder}/queries")

    # At most one row for each 64 bits of the table.
    slot = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1))
    marked = terms.select((slot / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(term & 63 as int))").alias("bit"))
    words = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in marked.groupBy("word").agg(F.bit_or("bit")).collect():
        words[word] = bits
    wanted = np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)

    index = docs.select("doc_id", "text").mapInArrow(_build_shards(wanted, settings), _INDEX.format(id=doc_kind))
    index = store_parquet(index, f"{folder}/index")
    n_docs, n_terms, n_items = (
        index.filter("term IS NULL").agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        + terms.agg(F.countDistinct("item") + F.max(F.col("item").isNull().cast("int"))).first()
    )
    # Queries are searched in blocks of limited size, and a shard's documents go to each block.
    n_blocks = -(-(n_items or 0) // settings.queries)
    block = F.pmod(F.xxhash64("item"), F.lit(max(1, n_blocks))).cast("int").alias("block")
    uses = terms.groupBy(block, "term").agg(F.collect_list(F.struct("item", "times")).alias("uses"))
    holders = index.filter("term IS NOT NULL").groupBy("term").agg(F.sum("n_docs").alias("df"))
    lists = index.join(uses.join(holders, "term"), "term").select("shard", "block", "term", "df", "parts", "uses", F.lit(None).cast(f"array<{doc_kind}>").alias("doc_ids"))
    whole = index.filter("term IS NULL").select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, n_blocks) - 1))).alias("block"), "term", F.lit(0).cast("bigint").alias("df"),
        "parts", F.lit(None).cast(lists.schema["uses"].dataType).alias("uses"), "doc_ids",
    )
    # A shard's documents are of use only where it holds a term of the block.
    whole = whole.join(lists.select("shard", "block").distinct(), ["shard", "block"], "left_semi")
    best = lists.unionByName(whole).groupBy("shard", "block").applyInArrow(
        _search_shard(n_docs, n_terms, settings), f"item_id {item_kind}, doc_id {doc_kind}, score bigint"
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score")
    return ranked.filter(F.col("rank") <= settings.results)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
