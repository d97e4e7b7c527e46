"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; ``A``-``Z`` count as ``a``-``z``.  Texts are
taken in groups of about ``GROUP_BYTES`` (one longer text forms a group of its
own), so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_CODE = np.arange(1, 257, dtype=np.uint64)
_CODE[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Odd multipliers that make a shingle's hash depend on the order of its words.
_ORDER = np.array([pow(0xD1342543DE82EF95, k, 1 << 64) for k in range(1, SHINGLE_WORDS + 1)], dtype=np.uint64)


class HashedTexts(NamedTuple):
    """Hashes of consecutive texts; text ``i`` owns ``hashes[starts[i]:starts[i + 1]]``."""

    first: int
    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def text_groups(offsets: np.ndarray, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``group_bytes`` bytes."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + group_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class WordSpans(NamedTuple):
    """Words of consecutive texts; text ``i`` owns the words ``starts[i]`` to ``starts[i + 1]``."""

    first: int
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray
    sums: np.ndarray
    down: np.ndarray

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``begins`` to before ``ends``."""
        return mix((self.sums[ends] - self.sums[begins]) * self.down[begins])


def word_spans(column: pa.Array) -> Iterator[WordSpans]:
    """Where the words of each text lie, with sums that give the hash of any range."""
    data, offsets = text_bytes(column)
    up = down = np.zeros(0, np.uint64)
    for first, last in text_groups(offsets):
        part = data[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        if len(up) < len(part) + 1:
            up, down = _powers(_BASE, len(part) + 1), _powers(_INVERSE, len(part) + 1)
        word = ~_SPACE[part]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        full = bounds[:-1] < bounds[1:]
        begins[bounds[:-1][full]] = word[bounds[:-1][full]]
        ends[bounds[1:][full] - 1] = word[bounds[1:][full] - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODE[part] * up[: len(part)], out=sums[1:])
        yield WordSpans(first, begins, ends, np.searchsorted(begins, bounds), sums, down)


def hashed_words(column: pa.Array) -> Iterator[HashedTexts]:
    """One hash for each word of each text, in order."""
    for spans in word_spans(column):
        yield HashedTexts(spans.first, spans.hashes(spans.begins, spans.ends), spans.starts)


def shingle_sets(column: pa.Array) -> Iterator[HashedTexts]:
    """The sorted distinct five-word shingles of each text.

    A text with one to four words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    for first, words, starts in hashed_words(column):
        counts = np.diff(starts)
        joined = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
        for k in range(SHINGLE_WORDS):
            joined += words[k : k + len(joined)] * _ORDER[k]
        joined = mix(joined)
        sets = []
        for a, n in zip(starts[:-1].tolist(), counts.tolist()):
            if n >= SHINGLE_WORDS:
                sets.append(np.unique(joined[a : a + n - SHINGLE_WORDS + 1]))
            elif n:
                total = np.sum(words[a : a + n] * _ORDER[:n], dtype=np.uint64)
                sets.append(mix(np.array([total + np.uint64(n)], dtype=np.uint64)))
            else:
                sets.append(joined[:0])
        yield HashedTexts(
            first,
            np.concatenate(sets) if sets else joined[:0],
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64),
        )
