"""License scans: exact phrases, and every text block that contains enough of a license template.

A template is the set of its word pairs.  It is compared with blocks of text:
runs of twice as many words as the template has, starting at every template's
length, so that an occurrence lies whole in some block however its lines are
broken.  A block matches if it contains at least ``threshold`` of the pairs.

The join is exact and looks at few blocks.  Pairs are ordered from rare to
common by how often they occur in the collection.  A matching block must hold
one of a template's first pairs in that order (prefix filter), must have enough
words (length filter), and the pairs that can still be shared from the first
shared one on must reach the threshold (positional filter).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinkit.llm.textscan import LETTER_WORDS, Words, run_hashes, shingles, text_slices
from joinkit.sources.tables import read_table

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which texts are put under a license, and the label of each license.
TEMPLATES = {
    "Released under the MIT License.": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit-notice",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
    "software to the public domain worldwide.": "cc0-1.0",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
    "transmit the Software": "bsl-1.0",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
    "for any damages arising from the use of this software.": "zlib",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
}
THRESHOLD = 0.9
#: Templates and phrases are sent to every task; together they may have this many words.
MAX_TEMPLATE_WORDS = 1_000_000


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), LETTER_WORDS).hashes()


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Distinct hashes of neighbouring words."""
    return next(shingles(hashes, np.array([0, len(hashes)]), 2))


@dataclass(frozen=True)
class Template:
    """A template's label, length in words, pairs from rare to common, how many a block must share, and the pairs of its prefix."""

    label: str
    n_words: int
    pairs: np.ndarray
    needed: int
    prefix: np.ndarray


def order_templates(templates: Mapping[str, str], counts: Mapping[int, int], threshold: float) -> list[Template]:
    """Templates with their pairs ordered by their count in the collection."""
    out = []
    for text, label in templates.items():
        hashes = _word_hashes(text)
        if len(hashes) < 2:
            raise ValueError(f"a license template needs two words or more: {text!r}")
        pairs = np.array(sorted(_pairs(hashes).tolist(), key=lambda p: (counts.get(p, 0), p)), np.uint64)
        needed = max(1, math.ceil(threshold * len(pairs) - 1e-9))
        out.append(Template(label, len(hashes), pairs, needed, pairs[: len(pairs) - needed + 1]))
    return out


class PairHits:
    """The places in a slice of texts where any pair of a given set stands."""

    def __init__(self, wanted: np.ndarray):
        self._wanted = np.unique(wanted)
        # Most pairs are none of the set; one look at their top bits tells.
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[(self._wanted >> np.uint64(48)).astype(np.int64)] = True

    def find(self, pairs: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(self._maybe[(pairs >> np.uint64(48)).astype(np.int64)])
        return places[np.isin(pairs[places], self._wanted)]


def matching_blocks(pairs: np.ndarray, prefix_places: np.ndarray, template: Template) -> Iterator[tuple[int, float]]:
    """First word and containment of each block of one text that matches ``template``.

    ``pairs`` are the text's word pairs in order, and ``prefix_places`` those that are in the template's prefix.
    """
    n = template.n_words
    place_in_order = {p: i for i, p in enumerate(template.pairs.tolist())}
    starts = {max(0, b * n) for place in prefix_places.tolist() for b in (place // n - 1, place // n)}
    for start in sorted(starts):
        block = pairs[start : start + 2 * n - 1]
        if len(block) < template.needed:
            continue
        shared = sorted({place_in_order[p] for p in block.tolist() if p in place_in_order})
        if shared and min(len(shared), len(template.pairs) - shared[0]) >= template.needed:
            yield start, len(shared) / len(template.pairs)


def _count_pairs(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, totals = PairHits(wanted), {}
        for _, data, ends in text_slices(batches):
            pairs = run_hashes(Words(data, ends, LETTER_WORDS).hashes(), 2)
            for pair, n in zip(*(x.tolist() for x in np.unique(pairs[hits.find(pairs)], return_counts=True))):
                totals[pair] = totals.get(pair, 0) + n
        yield pa.record_batch({
            "pair": np.array(list(totals), np.uint64).view(np.int64), "n": pa.array(list(totals.values()), pa.int64()),
        })

    return count


_RESULT = {
    "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
    "base_labels": "string", "labels": "string", "score": "double",
}


def _scan(templates: list[Template], phrases: Mapping[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [(label, _word_hashes(text)) for text, label in phrases.items()]
        first_pairs = np.array([run_hashes(words[:2], 2)[0] for _, words in searched], np.uint64)
        hits = PairHits(np.concatenate([t.prefix for t in templates] + [first_pairs]))
        for rows, data, ends in text_slices(batches):
            words = Words(data, ends, LETTER_WORDS)
            hashes, bounds = words.hashes(), words.bounds
            pairs = run_hashes(hashes, 2)
            found = hits.find(pairs)
            limits = np.searchsorted(found, bounds)
            out: dict[str, list] = {name: [] for name in _RESULT}
            for i, (start, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                places = found[limits[i] : limits[i + 1]]
                places = places[places < stop - 1]
                base: list[tuple[int, str]] = []
                labels: set[str] = set()
                score = 0.0
                if len(places):
                    here = pairs[places]
                    for (label, phrase), first_pair in zip(searched, first_pairs):
                        for place in places[here == first_pair].tolist():
                            if place + len(phrase) <= stop and np.array_equal(hashes[place : place + len(phrase)], phrase):
                                base.append((place - start, label))
                    for template in templates:
                        in_prefix = places[np.isin(here, template.prefix)] - start
                        for _, containment in matching_blocks(pairs[start : stop - 1], in_prefix, template) if len(in_prefix) else ():
                            labels.add(template.label)
                            score = max(score, containment)
                named = {label for _, label in base}
                spots = [place for place, _ in base]
                out["n_words"].append(stop - start)
                out["n_base"].append(len(base))
                out["first_word"].append(min(spots, default=None))
                out["last_word"].append(max(spots, default=None))
                out["base_labels"].append(",".join(sorted(named)))
                out["labels"].append(",".join(sorted(named | labels)))
                out["score"].append(1.0 if named else score)
            kinds = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array(out[name], kinds[kind]) for name, kind in _RESULT.items())], [*rows.schema.names, *_RESULT]
            )

    return scan


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES, threshold: float = THRESHOLD
) -> DataFrame:
    """Add to every row of ``docs`` what its ``text`` says about licenses.

    ``n_words``; ``n_base``, the places where a phrase stands, with the
    ``first_word`` and ``last_word`` at which one starts (NULL without any);
    ``base_labels`` of the phrases; ``labels`` of phrases and templates; and
    ``score``: 1 for a phrase, else the largest containment of a matching
    template, else 0.  Phrases need two words or more.  A NULL text counts as
    empty.  Columns named like a result give way to it.
    """
    n_words = sum(len(_word_hashes(text)) for text in [*templates, *phrases])
    if n_words > MAX_TEMPLATE_WORDS:
        raise ValueError(f"{n_words} words in templates; scan them in groups of at most {MAX_TEMPLATE_WORDS}")
    wanted = np.concatenate([np.zeros(0, np.uint64), *(_pairs(_word_hashes(text)) for text in templates)])
    counted = docs.select("text").mapInArrow(_count_pairs(wanted), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = {r["pair"] % (1 << 64): r["n"] for r in counted.collect()}
    kept = docs.drop(*_RESULT)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields), *(f"{n} {k}" for n, k in _RESULT.items())])
    return kept.mapInArrow(_scan(order_templates(templates, counts, threshold), phrases), schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", *_RESULT)
