"""Quality counts of a text, and a verdict from the passages that it repeats.

The suffixes of a document, taken word by word, are sorted by prefix doubling.
The longest prefix that a suffix shares with a neighbour in that order is the
longest passage from there on which occurs twice. The union of these passages
may cover only a part of the text, and none may be too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.tokens import Words, hash_windows, hash_words, passage_hashes, small_batches, split_words

#: Shorter repeats are ordinary phrases.
MIN_REPEAT = 8

#: A kept text has at most this share of its words in repeats, and no repeat of more than this many words.
MAX_COVERED = 0.3
MAX_REPEAT = 400

#: Every text needs this many words, and at most this percentage of them in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_WINDOWS = 50

SYMBOLS = "#*$%&|<>"

_is_symbol = np.zeros(256, dtype=bool)
_is_symbol[list(SYMBOLS.encode())] = True


def longest_repeats(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there on that its document has elsewhere too.

    ``hashes`` are those of the words of all documents in a row, and
    ``document`` holds the number of each word's document.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    last = np.searchsorted(document, document, side="right")  # where each word's document ends
    order = np.lexsort((hashes, document))  # the suffix array, so far by the first word
    new = np.ones(n, bool)
    new[1:] = (document[order][1:] != document[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 1  # ranks are equal where the next so many words are
    while True:
        sizes = np.bincount(rank, minlength=n)
        slots = np.flatnonzero(sizes[rank[order]] > 1)  # suffixes that still tie
        if not len(slots):
            break
        tied = order[slots]
        after = tied + width
        inside = after < last[tied]
        # a suffix that ends here ties with no other; the shorter one comes first
        follow = np.where(inside, rank[np.minimum(after, n - 1)] + n, last[tied] - tied)
        by = np.lexsort((follow, rank[tied]))
        tied, follow = tied[by], follow[by]
        order[slots] = tied
        new = np.ones(len(tied), bool)
        new[1:] = (rank[tied][1:] != rank[tied][:-1]) | (follow[1:] != follow[:-1])
        rank[tied] = slots[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        width *= 2
    # neighbours in the order share the most; how much, the hashes of ever shorter passages tell
    a, b = order[:-1], order[1:]
    hash_of = passage_hashes(hashes)
    shared = np.zeros(n - 1, np.int64)
    while width:
        x, y = a + shared, b + shared
        fits = np.flatnonzero((np.maximum(x - last[a], y - last[b]) + width <= 0) & (document[a] == document[b]))
        shared[fits[hash_of(x[fits], width) == hash_of(y[fits], width)]] += width
        width //= 2
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """True for the positions below ``n`` inside any of the spans."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth)[:n] > 0


def _per_document(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def _repeated_windows(words: Words, hashes: np.ndarray, width: int = 3) -> np.ndarray:
    """True for words in a window of ``width`` words that their document has twice or more."""
    windows, document = hash_windows(hashes, width), words.document
    starts = np.flatnonzero(document[: len(windows)] == document[len(document) - len(windows) :])
    windows, document = windows[starts], document[starts]
    order = np.lexsort((windows, document))
    same = (windows[order][1:] == windows[order][:-1]) & (document[order][1:] == document[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    starts = starts[order[twice]]
    return _covered(starts, np.full(len(starts), width), len(hashes))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def quality_counts(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each document, and whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an earlier
    one), ``n_repeat_words`` (words in repeated three-word windows),
    ``base_failed``, ``n_covered`` (words in repeats of at least
    ``MIN_REPEAT`` words), ``longest_repeat`` and ``kept``. A null or empty
    text has no words and fails. Every row gives one row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"))
            hashes = hash_words(words)
            edges = words.first
            repeat = longest_repeats(hashes, words.document)
            starts = np.flatnonzero(repeat >= MIN_REPEAT)
            longest = np.zeros(len(batch), np.int64)
            np.maximum.at(longest, words.document[starts], repeat[starts])
            letters = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])  # bytes that begin a character
            chars = np.concatenate([[0], np.cumsum(letters[words.ends] - letters[words.starts])])
            symbols = np.concatenate([[0], np.cumsum(_is_symbol[words.data])])
            in_words = np.concatenate([[0], np.cumsum(symbols[words.ends] - symbols[words.starts])])
            texts = batch.column("text").cast(pa.binary())
            found = {
                "doc_id": batch.column("doc_id"),
                "n_words": words.counts,
                "word_chars": chars[edges[1:]] - chars[edges[:-1]],
                "n_symbols": in_words[edges[1:]] - in_words[edges[:-1]],  # no symbol is a separator
                "n_dup_lines": np.array([_repeated_lines(text.as_py() or b"") for text in texts]),
                "n_repeat_words": _per_document(_repeated_windows(words, hashes), edges),
                "n_covered": _per_document(_covered(starts, repeat[starts], len(hashes)), edges),
                "longest_repeat": longest,
            }
            yield pa.record_batch([pa.array(x) if isinstance(x, np.ndarray) else x for x in found.values()], list(found))

    rows = docs.select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")
    counted = rows.mapInArrow(count, rows.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in counts)).schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_WINDOWS * F.col("n_words"))
    fine = (F.col("n_covered") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= MAX_REPEAT)
    return counted.select("doc_id", *counts, failed.alias("base_failed"), (~failed & fine).alias("kept"))
