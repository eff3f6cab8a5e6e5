"""Identify the language of a text with an error-correcting output code.

Every known language gets a codeword of bits. One linear classifier per bit,
over hashed three-byte sequences of the whole text, predicts that bit; the
language whose codeword loses least is chosen. A few wrong bits still lead to
the right codeword, and two codewords that fit almost equally well mark the
text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents that the classifiers are fitted on: of each language, and of all together.
ROWS_PER_LANGUAGE = 500
MAX_ROWS = 20_000

#: Parts in which the rows of a language are first chosen from.
KEY_PARTS = 64

#: Three-byte sequences are hashed into this many counts.
FEATURES = 2048

#: Added to the diagonal of the least-squares fit.
RIDGE = 1e-3

#: A text is ambiguous when the best language scores less than this share of the best two.
CLEAR_SHARE = 0.55

UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_AT_A_TIME = 1 << 20


def features(text: bytes) -> np.ndarray:
    """Square roots of the counts of hashed three-byte sequences, scaled to length 1."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, max(1, len(text) - 2), _AT_A_TIME):
        part = _LOWER[np.frombuffer(text, np.uint8, min(len(text) - at, _AT_A_TIME + 2), at)]
        codes = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        counts += np.bincount(codes, minlength=FEATURES)
    found = np.sqrt(counts, dtype=np.float32)
    return found / max(np.linalg.norm(found), 1e-9)


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language; every two rows differ in at least half of the columns.

    Up to seven languages get every way to divide them in two, more get rows of a Hadamard matrix.
    """
    if n <= 7:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    order = 1 << (n - 1).bit_length()
    both = np.arange(n)[:, None] & np.arange(1, order)[None, :]
    return np.where(np.bitwise_count(both) & 1, 1, -1)


@dataclass
class LanguageModel:
    """Classifier weights (a column per bit), how far each bit can be trusted, and the codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: list[str]) -> LanguageModel:
        """Least squares for each bit; languages weigh the same, however many rows they have."""
        languages, label = np.unique(np.array(labels, dtype=object).astype(str), return_inverse=True)
        codes = codewords(len(languages))
        if not codes.shape[1]:
            return cls(languages.tolist(), codes, np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0))
        rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
        share = (1 / np.bincount(label)[label] / len(languages)).astype(np.float32)[:, None]
        bits = codes[label].astype(np.float32)
        squares = rows.T @ (rows * share) + RIDGE * np.eye(rows.shape[1], dtype=np.float32) / len(languages)
        weights = np.linalg.solve(squares, rows.T @ (bits * share)).astype(np.float32)
        right = ((rows @ weights * bits > 0) * share).sum(axis=0)
        return cls(languages.tolist(), codes, weights, np.clip(2 * right - 1, 0.01, 1))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its score from 0 to 1, and its share of the best two scores."""
        margins = rows @ self.weights[:-1] + self.weights[-1]
        # hinge loss of every codeword, each bit weighted by its trust
        loss = (np.maximum(0, 1 - margins[:, None, :] * self.codes[None]) * self.trust).sum(axis=2)
        fit = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss) / max(1.0, self.trust.sum() / 2))
        best = fit.argmax(axis=1)
        second = np.sort(fit, axis=1)[:, -2] if len(self.languages) > 1 else np.zeros(len(rows))
        return best, fit.max(axis=1) / fit.sum(axis=1), 1 / (1 + second)


def train(docs: DataFrame, labelled: Column) -> LanguageModel | None:
    """Fit on at most ``ROWS_PER_LANGUAGE`` of the ``labelled`` rows of each non-null ``lang``; None without such rows.

    Rows with the same doc_id, text and ``lang`` count as one.
    """
    known = docs.where(labelled & F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
    n_languages = known.select("lang").distinct().count()
    if not n_languages:
        return None
    each = max(1, min(ROWS_PER_LANGUAGE, MAX_ROWS // n_languages))
    known = known.select("lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    chosen = known.select("lang", "key").distinct().withColumn("part", F.pmod("key", F.lit(KEY_PARTS)))
    # the first of each part, then the first of those: no task gets keys from all input files
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("key")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= each)
    chosen = chosen.select("lang", "key")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "features"])

    rows = known.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"]).select("lang", "text")
    found = rows.mapInArrow(of, "lang string, features binary").toArrow().sort_by([("lang", "ascending"), ("features", "ascending")])
    vectors = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return LanguageModel.fit(vectors, found["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``doc_id``.

    The prediction uses the text alone. A text that is null or has no letter is
    ``und`` with score 0 and not ambiguous, and so is every text if there is no
    model because no document was labelled. Every row of ``docs`` gives one row.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                rows = np.stack([features(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())])
                best, score, share = model.predict(rows)
                names = pa.array(model.languages, pa.string()).take(pa.array(best))
                columns = [batch.column("doc_id"), names, pa.array(score, pa.float64()), pa.array(share < CLEAR_SHARE), batch.column("letters")]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "ambiguous", "letters"])

    letters = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))
    rows = docs.select("doc_id", F.when(letters, F.col("text")).alias("text"), letters.alias("letters"))
    empty = rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"), "letters")
    found = rows.mapInArrow(of, empty.schema) if model else empty.withColumn("letters", F.lit(False))
    return found.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("letters") & F.col("ambiguous")).alias("ambiguous"),
    )
