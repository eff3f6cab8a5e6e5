"""Score texts with an interpolated modified Kneser-Ney model of three-word windows.

Spark counts every window of neighbouring words of the training texts; their
number, the order, can be chosen. Batches send their distinct windows packed by
hash range, common words as short numbers; each range is merged and written as
one file with sorted hashes and counts. It also sends on what it knows of the
shorter windows that its windows end and begin with, and so on down to single
words. Workers map the files into memory and look up a batch of tokens file by
file, so a model may be larger than a worker's memory.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.tokens import hash_words, mix, small_batches, split_words
from retailscope.sources.storage import new_run_dir, passing_shuffles, passing_tables, write_table

#: Stand for the end of a text, which is a token, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)

#: Words of the longest windows: each word is judged by the ones before it in its window.
ORDER = 3

#: Bytes of training text for which one file is made of each length of window.
RANGE_BYTES = 8 << 20

#: What is known of shorter windows is shuffled in so many parts, one after the other, which saves disk.
PARTS = 3

#: Bytes of text whose windows are counted at a time, and looked up, which takes more memory for each word.
BATCH_BYTES = 6 << 20
LOOK_UP_BYTES = 2 << 20

#: Windows are dealt to the files by their last word but one; those of words that are more than one in this many are spread over all files.
FREQUENT = 4096

#: Words at most that are sent as numbers, and how often a batch must have a word to propose it.
NUMBERED_WORDS = 1 << 20
OFTEN = 2

#: Entries of a file that share the first bits of their hash, on average; the place of each such group is stored.
GROUP = 16

#: Files of a remote store that a worker keeps copies of; others are removed when it needs more.
NEAR_FILES = 128

#: Added to every count by the baseline, which knows single words only.
BASE_ADDED = 0.1

#: What is known of a window shorter than the order: occurrences, distinct words before it, occurrences as the
#: beginning of a longer window, and distinct longer windows that it begins, seen once, twice, more often.
COLUMNS = 6


def _windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``order`` words that end at each token, a row for each place, and the number of the token's text."""
    words = split_words(texts, lower=True)
    count = words.counts + 1
    document = np.repeat(np.arange(len(count)), count)
    windows = np.full((order, len(document)), END)
    windows[-1, np.arange(len(words)) + words.document] = hash_words(words)
    begins = np.cumsum(count) - count
    for k in range(order - 1, 0, -1):
        windows[k - 1, 1:] = windows[k, :-1]
        windows[k - 1, begins] = START
    return windows, document


def _keys(windows: np.ndarray) -> np.ndarray:
    """One hash for each window; that of a single word is its own."""
    keys = windows[0]
    for word in windows[1:]:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + word)
    return keys


@dataclass
class WordNumbers:
    """Numbers of common words, from 1 in order of frequency. They only save space and split the work."""

    words: np.ndarray
    n_frequent: int  #: so many of the first ones are frequent

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """A word and its number by the first 22 bits of the hash; the most frequent word takes the slot."""
        word, number = np.zeros(1 << 22, np.uint64), np.zeros(1 << 22, np.uint32)
        at = (self.words >> np.uint64(42))[::-1]
        word[at], number[at] = self.words[::-1], np.arange(len(self.words), 0, -1)
        return word, number

    def of(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for those without one."""
        word, number = self._slots
        at = words >> np.uint64(42)
        return np.where(word[at] == words, number[at], np.uint32(0))


def _ranges(keys: np.ndarray, windows: np.ndarray, numbers: WordNumbers, n: int) -> np.ndarray:
    """Which of ``n`` files a window is in. Those with the same last word but one are together, unless it is frequent."""
    if len(windows) > 1:
        number = numbers.of(windows[-2])
        keys = np.where((number > 0) & (number <= numbers.n_frequent), keys, windows[-2])
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.uint16 if n <= 1 << 16 else np.int64)


def _small(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), "zstd", asbytes=True)


def _packed(windows: np.ndarray, columns: np.ndarray, ranges: np.ndarray, numbers: WordNumbers, n: int) -> list[dict]:
    """A row for each of ``n`` ranges with its windows and their columns, each compressed on its own.

    A word is three bytes, its number; the hashes of those without a number follow.
    """
    coded = numbers.of(windows)
    order = np.argsort(coded[max(0, len(coded) - 2)].astype(np.uint64) << np.uint64(32) | coded[0])  # equal words side by side compress well
    order = order[np.argsort(ranges[order], kind="stable")]
    windows, coded, columns = (np.take(rows, order, axis=1) for rows in (windows, coded, columns))
    edges = np.searchsorted(ranges[order], np.arange(n + 1))
    rows = []
    for k in np.flatnonzero(np.diff(edges)):
        part = slice(edges[k], edges[k + 1])
        words = [_small(number[part].view(np.uint8).reshape(-1, 4)[:, :3].T) for number in coded]
        rare = windows[:, part][coded[:, part] == 0]
        kinds = [np.min_scalar_type(column[part].max()) for column in columns]
        values = [bytes([kind.itemsize]) + _small(column[part].astype(kind)) for kind, column in zip(kinds, columns)]
        rows.append({"range": int(k), "packed": [*words, _small(rare), *values], "n": int(edges[k + 1] - edges[k])})
    return rows


def _unpacked(packed: list[bytes], n: int, length: int, numbers: WordNumbers) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` windows and their columns from a row of :func:`_packed`."""

    def whole(part: bytes, size: int, kind: type | str) -> np.ndarray:
        return np.frombuffer(pa.decompress(part, size, "zstd"), kind)

    coded = np.zeros((length, n, 4), np.uint8)
    for number, part in zip(coded, packed):
        number[:, :3] = whole(part, 3 * n, np.uint8).reshape(3, n).T
    coded = coded.view(np.uint32)[..., 0]
    windows = np.concatenate([np.zeros(1, np.uint64), numbers.words])[coded]
    windows[coded == 0] = whole(packed[length], 8 * int((coded == 0).sum()), np.uint64)
    columns = [whole(part[1:], part[0] * n, f"u{part[0]}") for part in packed[length + 1 :]]
    found = np.zeros((1 if len(columns) == 1 else COLUMNS, n), np.int64)
    # a longer window tells either of its end, in the first two columns, or of its beginning, in the others
    found[-len(columns) if len(columns) > 2 else 0 :][: len(columns)] = columns
    return windows, found


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the order of all keys, and where each distinct one begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], order, first


def _summed(keys: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where each occurs, and the sum of each column by key."""
    keys, order, first = _distinct(keys)
    return keys, order[first], np.stack([np.add.reduceat(column[order], first, dtype=np.int64) for column in columns])


def _write(folder: str, keys: np.ndarray, columns: np.ndarray, exact: bool) -> str:
    """Write a file of sorted hashes and what is known of each.

    The first bits of a hash lead to its group, so 32 more bits are stored, or
    with ``exact`` the whole hash. Few different rows of columns occur; each is
    stored once, and an entry holds its number.
    """
    bits = max(1, int(len(keys) // GROUP).bit_length())
    begins = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.uint32)
    stored = keys if exact else (keys >> np.uint64(32 - bits)).astype(np.uint32)
    kinds, order, first = _distinct(_keys(columns.astype(np.uint64)))
    number = np.empty(len(keys), np.min_scalar_type(len(kinds)))
    number[order] = np.repeat(np.arange(len(kinds)), np.diff(first, append=len(keys)))
    head = np.array([bits, len(keys), len(kinds), len(columns)])
    path = f"{folder}/{uuid.uuid4().hex}"
    store, at = fs.FileSystem.from_uri(path)
    store.create_dir(at.rpartition("/")[0])
    with store.open_output_stream(at) as out:
        for array in (head, columns[:, order[first]].astype(np.float64), stored, begins, number):
            out.write(np.ascontiguousarray(array))
    return path


def _look_up(data: np.ndarray, keys: np.ndarray, exact: bool) -> np.ndarray:
    """What a file of :func:`_write` holds of each key, a row for each column; 0 for keys that it doesn't have."""
    at = 0

    def take(n: int, kind: type | np.dtype) -> np.ndarray:
        nonlocal at
        at += n * np.dtype(kind).itemsize
        return data[at - n * np.dtype(kind).itemsize : at].view(kind)

    bits, n, n_kinds, n_columns = map(int, take(4, np.int64))
    columns = take(n_kinds * n_columns, np.float64).reshape(n_columns, -1)
    stored, begins, number = take(n, np.uint64 if exact else np.uint32), take((1 << bits) + 1, np.uint32), take(n, np.min_scalar_type(n_kinds))
    group = (keys >> np.uint64(64 - bits)).astype(np.int64)
    wanted = keys if exact else (keys >> np.uint64(32 - bits)).astype(np.uint32)
    place, end = begins[group].astype(np.int64), begins[group + 1].astype(np.int64)
    # all keys at once skip smaller entries of their group, by halving steps
    step = 1 << int((end - place).max()).bit_length() >> 1
    while step:
        last = place + (step - 1)
        place += step * ((last < end) & (stored.take(last, mode="clip") < wanted))
        step >>= 1
    there = np.flatnonzero((place < end) & (stored.take(place, mode="clip") == wanted))
    found = np.zeros((n_columns, len(keys)))
    found[:, there] = columns[:, number[place[there]]]
    return found


@lru_cache(NEAR_FILES)
def _near(path: str) -> str | IO[bytes]:
    """A file to map into memory; one in a remote store is first copied next to the worker."""
    store, at = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return at
    copy = tempfile.NamedTemporaryFile()  # goes with the worker
    with store.open_input_stream(at) as source:
        while part := source.read(1 << 24):
            copy.write(part)
    copy.flush()
    return copy


def _mapped(path: str) -> np.ndarray:
    """The bytes of a file, mapped into memory for one look-up, so that a worker never holds the whole model."""
    return np.asarray(np.memmap(_near(path), np.uint8, "r"))


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from the numbers ``n`` of things counted 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (float(x) for x in n)
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.75])  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def _tally(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass
class WindowModel:
    """Files and totals of a trained model; ``files`` has the paths by length of window and hash range."""

    order: int
    files: dict[tuple[int, int], str]
    n_ranges: int
    numbers: WordNumbers
    n_tokens: int
    n_words: int
    n_pairs: int
    discounts: list[np.ndarray]  #: by length of window, single words first
    left_for_all: float  #: probability that the discounts of single words leave to all words alike

    def _known(self, windows: np.ndarray) -> np.ndarray:
        """What the files of this length of window hold of each of ``windows``, a row for each column."""
        length, keys = len(windows), _keys(windows)
        ranges = _ranges(keys, windows, self.numbers, self.n_ranges)
        found = np.zeros((1 if length == self.order else COLUMNS - (length > 1), len(keys)))
        by_range = np.argsort(ranges, kind="stable")
        edges = np.searchsorted(ranges[by_range], np.arange(self.n_ranges + 1))
        for k in np.flatnonzero(np.diff(edges)):
            if (length, k) in self.files:
                asked = by_range[edges[k] : edges[k + 1]]
                found[:, asked] = _look_up(_mapped(self.files[length, k]), keys[asked], length == 1)
        return found

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Of each text: tokens, tokens known from training, and the log10 probability by single words and by the model."""
        windows, document = _windows(texts, self.order)
        # what comes before a token is the window of the token before it, or the one added at the end
        before = np.arange(len(document)) - 1
        before[np.flatnonzero(np.diff(document, prepend=-1))] = len(document)
        windows = np.concatenate([windows, np.full((self.order, 1), START)], axis=1)
        kinds, *begins, seen = self._known(windows[-1:])
        seen, kinds = seen[:-1], kinds[:-1]
        base = np.log10((seen + BASE_ADDED) / (self.n_tokens + BASE_ADDED * (self.n_words + 1)))
        off = self.discounts[0][np.minimum(kinds, 3).astype(np.int64)]
        chance = (kinds - off) / max(1, self.n_pairs) + self.left_for_all / (self.n_words + 1)
        for length in range(2, self.order + 1):
            begun, *ends = (column[before] for column in begins)
            counts, *begins = self._known(windows[-length:])
            counts, taken = counts[:-1], self.discounts[length - 1]
            left = np.where(begun > 0, sum(n * off for n, off in zip(ends, taken[1:])) / np.maximum(begun, 1), 1.0)
            chance = (counts - taken[np.minimum(counts, 3).astype(np.int64)]) / np.maximum(begun, 1) + left * chance

        def per_text(x: np.ndarray) -> np.ndarray:
            return np.bincount(document, x, len(texts))

        return np.bincount(document, minlength=len(texts)), per_text(seen > 0).astype(np.int64), per_text(base), per_text(np.log10(chance))


def _word_numbers(docs: DataFrame, size: int) -> WordNumbers:
    """Number the most common words of all texts, ``NUMBERED_WORDS`` at most; ``size`` is the texts' bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            before = _windows(batch.column("text"), 2)[0][0]
            words, _, first = _distinct(before)
            counts = np.diff(first, append=len(before))
            often = counts >= min(OFTEN, len(before) / FREQUENT)
            yield pa.record_batch([pa.array(words[often].view(np.int64)), pa.array(counts[often])], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # a word takes two bytes at least, so few words pass and the sort stays small
    top = found.where(F.col("n") >= size >> 25).orderBy(F.desc("n"), "word").limit(NUMBERED_WORDS).toPandas()
    return WordNumbers(top["word"].to_numpy(np.int64).view(np.uint64), int((top["n"] > top["n"].sum() / FREQUENT).sum()))


def train(docs: DataFrame, order: int = ORDER) -> WindowModel:
    """Count the windows of up to ``order`` words, two at least, of all texts and write the model to the shared folder.

    A null text is an empty one. What comes before a text counts as words of
    its own kind. As usual for this model, a window shorter than the order
    counts as often as there are distinct words before it, unless it begins
    before the text.
    """
    docs = docs.select("text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // RANGE_BYTES))
    numbers = _word_numbers(docs, size)
    folder = new_run_dir(docs.sparkSession, "language_model")
    schema = pa.schema({"range": pa.int32(), "packed": pa.list_(pa.binary()), "length": pa.int32(), "path": pa.string(), "n": pa.int64(), "tally": pa.list_(pa.int64())})
    rows = "range int, packed array<binary>, length int, path string, n long, tally array<long>"

    def distinct_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            windows, _ = _windows(batch.column("text"), order)
            keys, where, first = _distinct(_keys(windows))
            counts, windows = np.diff(first, append=len(where)), windows[:, where[first]]
            packed = _packed(windows, counts[None], _ranges(keys, windows, numbers, n), numbers, n)
            yield pa.RecordBatch.from_pylist(packed, schema)

    def merged(length: int) -> Callable[[pa.Table], pa.Table]:
        def merge(table: pa.Table) -> pa.Table:
            files = table.filter(pa.compute.is_valid(table["path"]))
            parts = table.filter(pa.compute.is_valid(table["packed"]))
            if not len(parts):
                return files
            unpacked = [_unpacked(packed.as_py(), n.as_py(), length, numbers) for packed, n in zip(parts["packed"], parts["n"])]
            windows, columns = (np.concatenate(part, axis=1) for part in zip(*unpacked))
            del unpacked
            keys, first, columns = _summed(_keys(windows), columns)
            windows, seen = windows[:, first], columns[0]
            counts = seen if length == order else np.where(windows[0] == START, seen, columns[1]) if length > 1 else columns[1]
            path = _write(folder, keys, np.stack([counts, *columns[2:], *([seen] if length == 1 else [])]), length == 1)
            tally = _tally(counts)
            if length == 1:
                tally += [int(seen.sum()), int((seen > 0).sum()), int(counts.sum()), int((counts > 2).sum())]
            out = [{"range": table["range"][0].as_py(), "length": length, "path": path, "tally": tally}]
            if length > 1:  # what this file knows of shorter windows, for the files of their hash ranges
                ended = counts > 0
                windows, seen, counts = windows[:, ended], seen[ended], counts[ended]
                ends = np.stack([seen, np.ones_like(seen)])
                begins = np.stack([counts, counts == 1, counts == 2, counts > 2])
                for shorter, known in ((windows[1:], ends), (windows[:-1], begins)):
                    keys, first, known = _summed(_keys(shorter), known)
                    shorter = shorter[:, first]
                    out += _packed(shorter, known, _ranges(keys, shorter, numbers, n), numbers, n)
            return pa.concat_tables([files, pa.Table.from_pylist(out, schema)])

        return merge

    spark = docs.sparkSession
    with passing_tables(spark), passing_shuffles(spark):
        found = docs.mapInArrow(distinct_windows, rows)
        for length in range(order, 0, -1):
            # written before the next length is merged, so that the larger shuffle of this one is gone by then
            parts = 1 if length == order else min(n, PARTS)
            tables = [new_run_dir(spark, "language_model_windows") for _ in range(parts)]
            for part, table in enumerate(tables):
                some = found if parts == 1 else found.where(F.floor(F.col("range") * parts / n) == part)
                write_table(some.groupBy("range").applyInArrow(merged(length), rows), table)
            found = spark.read.schema(rows).parquet(*tables)
        return _model(found.select("range", "length", "path", "tally").collect(), order, n, numbers)


def _model(files: list, order: int, n: int, numbers: WordNumbers) -> WindowModel:
    """Put the model together from the list of its files, one at most for each length of window and of ``n`` ranges."""
    tallies = np.zeros((order, 4))
    totals = np.zeros(4, np.int64)
    for file in files:
        tallies[file["length"] - 1] += file["tally"][:4]
        if file["length"] == 1:
            totals += file["tally"][4:]
    n_tokens, n_words, n_pairs, often = map(int, totals)
    off = [discounts(tally) for tally in tallies]
    left = off[0][1:] @ [tallies[0, 0], tallies[0, 1], often] / n_pairs if n_pairs else 1.0
    paths = {(file["length"], file["range"]): file["path"] for file in files}
    return WindowModel(order, paths, n, numbers, n_tokens, n_words, n_pairs, off, float(left))


def score_texts(docs: DataFrame, model: WindowModel) -> DataFrame:
    """The log10 probability of each whole text, its end included.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``base_score`` by single words and ``score`` by the
    model. A null or empty text has its end as the only token. Without any
    training text every token has probability 1. Every row gives one row.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", LOOK_UP_BYTES):
            columns = [batch.column("doc_id"), *map(pa.array, model.score(batch.column("text")))]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select("doc_id", "text")
    schema = rows.select("doc_id", *(F.lit(0).cast(kind).alias(name) for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))))
    return rows.mapInArrow(of, schema.schema)
