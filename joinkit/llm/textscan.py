"""Whole-batch text scanning: word boundaries, word hashes and shingles of many texts at once.

Tasks receive texts as Arrow batches.  The functions here look at a slice of
such a batch as one array of UTF-8 bytes, so their cost is a few numpy passes
per slice rather than a Python loop over words.  A slice holds about
``SLICE_BYTES`` of text (a longer text is a slice of its own), which bounds a
task's memory whatever the number of rows.

Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random 64-bit value per byte value.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: Odd multipliers that tell the words of a shingle apart by position.
_PLACES = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


#: What separators become; no word holds it.
SPACE = 32


def _byte_classes(is_word) -> np.ndarray:
    """For each byte value the byte that words keep, A-Z in lower case, or a space for a separator."""
    return np.array([(b + 32 if 65 <= b <= 90 else b) if is_word(b) else SPACE for b in range(256)], np.uint8)


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = _byte_classes(lambda b: b != 32 and not 9 <= b <= 13)
#: Words are runs of ASCII letters and digits and of all other characters from U+0080 on.
LETTER_WORDS = _byte_classes(lambda b: b >= 128 or chr(b).isalnum())


def release_memory() -> None:
    """Give freed memory back to the system; a worker process that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their texts as bytes: (rows, UTF-8 bytes of all texts, where each text starts and ends).

    A NULL text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        if texts.null_count:
            texts = texts.fill_null("")
        if not len(texts):
            continue
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        ends = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start), data[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start]
            start = stop
        release_memory()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    def upto(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return upto(_BASE), upto(_BASE_INVERSE)


class RangeHasher:
    """Hashes any byte range of an array in constant time, after one pass over it."""

    def __init__(self, data: np.ndarray):
        ahead, self._back = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * ahead[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def every(self, width: int) -> np.ndarray:
        """The hashes of all ranges of ``width`` bytes, by start."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._back[: max(0, len(self._sums) - width)])


class Words:
    """The words of a slice of texts.

    ``starts`` and ``ends`` are byte positions in the slice; the words of text
    ``i`` are numbers ``bounds[i]`` to ``bounds[i + 1]``.  ``kept`` holds the
    slice's bytes as ``classes`` maps them.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, classes: np.ndarray):
        self.kept = classes[data]
        inside = self.kept != SPACE
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = ends[(ends > 0) & (ends < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, ends)

    def hashes(self) -> np.ndarray:
        return RangeHasher(self.kept)(self.starts, self.ends)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on, also of runs that cross from one text to the next."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for place in range(size):
        total += hashes[place : place + len(total)] * _PLACES[place]
    return mix(total)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    total = run_hashes(hashes, size)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= size:
            yield np.unique(total[start : stop - size + 1])
        elif stop > start:
            short = (hashes[start:stop] * _PLACES[: stop - start]).sum(dtype=np.uint64) + np.uint64(stop - start)
            yield mix(np.array([short], np.uint64))
        else:
            yield total[:0]
