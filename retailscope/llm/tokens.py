"""Words of whole texts, found and hashed for a batch of documents at a time.

The operators that run inside Python tasks work on the UTF-8 bytes of an Arrow
string column. A batch is split into words and hashed with a few numpy passes,
so no Python string is made per word. A word is a run of bytes other than
space and ``\\t`` to ``\\r``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, and tab to carriage return.
SEPARATOR_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

#: Words are hashed in slices of about this many bytes, which bounds the memory of a batch.
SLICE_BYTES = 1 << 21

#: Odd multipliers of the two rolling hashes (over bytes, and over words), and of the final mix.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

_WRAP = 1 << 64

_is_separator = np.zeros(256, dtype=bool)
_is_separator[list(SEPARATOR_BYTES)] = True

#: Maps A-Z to a-z and leaves every other byte, so multi-byte letters keep their case.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a batch: byte range of each, and where each document's words begin."""

    data: np.ndarray  #: UTF-8 bytes of the whole batch
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  #: index of each document's first word; one more entry than documents

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """Row number in the batch of the document that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the byte offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """All words of a string column; with ``lower``, A-Z are lower-cased first."""
    data, offsets = text_bytes(column)
    if lower:
        data = ASCII_LOWER[data]
    inside = ~_is_separator[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    finishes = inside
    finishes[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(MIX_1)
    h ^= h >> np.uint64(27)
    h *= np.uint64(MIX_2)
    h ^= h >> np.uint64(31)
    return h


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    out = np.empty(len(words), dtype=np.uint64)
    inverse = pow(BYTE_BASE, -1, _WRAP)
    at, powers, undo = 0, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    while at < len(words):
        begin = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, begin + SLICE_BYTES, "right")))
        size = int(words.ends[to - 1] - begin)
        if size > len(powers):
            powers, undo = _powers(BYTE_BASE, size), _powers(inverse, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((words.data[begin : begin + size].astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
        s, e = words.starts[at:to] - begin, words.ends[at:to] - begin
        out[at:to] = mix((sums[e] - sums[s]) * undo[s])
        at = to
    return out


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive word hashes, by the position of the first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(WORD_BASE, len(hashes)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _powers(pow(WORD_BASE, -1, _WRAP), n))


def passage_hashes(hashes: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function that gives the Rabin-Karp hash of the ``width`` word hashes from each start on."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(WORD_BASE, len(hashes)), out=sums[1:])
    undo = _powers(pow(WORD_BASE, -1, _WRAP), len(hashes))
    return lambda starts, width: (sums[starts + width] - sums[starts]) * undo[starts]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each take at most ``max_bytes``, unless one text alone takes more."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
