"""Draw documents that resemble a target set, by importance resampling over hashed word runs.

A text's separators are collapsed to single spaces. One regular expression per
length of run then scans it with overlapping matches that must begin and end at
a space or the text's ends, so each match is the span of one feature. Features
are counted in buckets by their CRC-32. A bucket's gain is the logarithm of how
much more frequent it is in the target than in the documents; a document's
score is the sum over its features plus Gumbel noise, so that taking the
highest scores draws without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.text import kept_table, numbered_table
from retailscope.llm.tokens import small_batches

#: What separates words: every ASCII character that is neither a digit nor a lower-case letter, after A-Z were lower-cased.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Words of a document that can be drawn, at least.
MIN_WORDS = 20

#: A gain of 1000 is a factor of e.
SCALE = 1000


def run_patterns(max_words: int) -> list[regex.Pattern]:
    """One pattern for each length of run. Words are parted by single spaces; the lookarounds keep a match from beginning or ending inside a word."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(max_words)]


def spaced_words(text: str | None) -> bytes:
    """The lower-cased words of a text, parted by single spaces."""
    return SEPARATORS.sub(b" ", (text or "").encode().lower()).strip()  # lower() of bytes changes A-Z alone


def feature_buckets(words: bytes, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of every run of words, repeats included, shorter runs first."""
    spans = chain.from_iterable(pattern.finditer(words, overlapped=True) for pattern in patterns)
    return np.fromiter((crc32(span[0]) % buckets for span in spans), np.int32)


def hashed_features(docs: DataFrame, key: str, max_words: int, buckets: int) -> DataFrame:
    """Of each text: its ``key``, ``n_words`` and ``features``, the bucket of every run of up to ``max_words`` words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(max_words)
        for batch in small_batches(batches, "text"):
            texts = [spaced_words(text.as_py()) for text in batch.column("text")]
            found = [feature_buckets(words, patterns, buckets) for words in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            features = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            counts = pa.array([words.count(b" ") + (words != b"") for words in texts], pa.int64())
            yield pa.record_batch([batch.column(key), counts, features], [key, "n_words", "features"])

    schema = docs.select(key, F.lit(0).cast("long").alias("n_words"), F.array(F.lit(0)).alias("features")).schema
    return docs.select(key, "text").mapInArrow(scan, schema)


def _bucket_counts(features: DataFrame, buckets: int) -> DataFrame:
    """Features in each bucket; every task sends one row for each of its buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten(), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held])], ["bucket", "n"])

    return features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``gain`` of every bucket, from the features of the documents and of the target set."""
    counts = (
        source.sparkSession.range(buckets)
        .withColumnRenamed("id", "bucket")
        .join(_bucket_counts(source, buckets).withColumnRenamed("n", "s"), "bucket", "left")
        .join(_bucket_counts(target, buckets).withColumnRenamed("n", "t"), "bucket", "left")
        .na.fill(0)
    )
    totals = counts.agg(F.coalesce(F.sum("s"), F.lit(0)).alias("all_s"), F.coalesce(F.sum("t"), F.lit(0)).alias("all_t"))
    ratio = f"((t + 1D) * (all_s + {buckets})) / ((s + 1D) * (all_t + {buckets}))"
    return counts.join(F.broadcast(totals)).select("bucket", F.expr(f"floor({SCALE} * ln({ratio}))").alias("gain"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 2, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``MIN_WORDS`` words, those like ``target`` most likely.

    Both tables have a ``text``; ``docs`` also has a ``doc_id``. Returns for
    every row of ``docs`` its ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, which counts the drawn documents from 1 and is null for the
    others. Equal scores go by ``doc_id``. A null or empty text has no features
    and weight 0. Rows with one doc_id share its noise; those without a doc_id
    have that of an empty one. Without target texts, all buckets' gains are
    set by the documents alone. An empty table gives an empty result.
    """
    found = kept_table(hashed_features(docs, "doc_id", max_words, buckets), "document_features")
    wanted = hashed_features(target.select("text", F.lit(0).alias("doc_id")), "doc_id", max_words, buckets)
    gains = np.zeros(buckets, np.int64)  # one number for each bucket
    for bucket, gain in bucket_gains(found, wanted, buckets).collect():
        gains[bucket] = gain

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            sizes = features.value_lengths().to_numpy(zero_copy_only=False)
            running = np.concatenate([[0], np.cumsum(gains[features.flatten()])])
            ends = np.cumsum(sizes)
            weights = running[ends] - running[ends - sizes]
            yield pa.record_batch([*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    schema = found.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_features"), F.lit(0).cast("long").alias("weight")).schema
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(2.0**32))))
    scored = found.select("doc_id", "n_words", "features").mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise)
    enough = F.col("n_words") >= MIN_WORDS
    ranked = numbered_table(scored, "document_scores", enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    quota = F.lit(ranked.where(enough).count() * percent // 100)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("number") <= quota, F.col("number")).alias("rank"))
