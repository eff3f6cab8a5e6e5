"""Drop lines that many documents share, from an index that documents can join and leave.

The index has two tables. ``lines`` lists the distinct long lines of every
document, and ``shards`` counts, for each line, the documents that hold it. A
shard is one row: the lines of one hash range with their exact counts in sorted
arrays, and a cuckoo filter over them. When documents join, the filter tells
which of their lines are new, so only the others are looked up. When they
leave, counts go down and lines that nobody holds any more leave the filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.cuckoo import CuckooFilter
from retailscope.llm.text import ascii_lower, kept_table

#: Shorter lines are never dropped (in characters), nor are those in fewer documents.
MIN_CHARS = 40
MIN_DOCUMENTS = 5

#: Lines that a shard is made for.
SHARD_LINES = 250_000

_STRIPPED = " \t\n\x0b\x0c\r"
_SHARDS = "shard int, filter binary, lines binary, documents binary, last binary"


@dataclass
class LineIndex:
    """``lines`` (``doc_id``, ``line``) and ``shards`` of the documents in the index."""

    lines: DataFrame
    shards: DataFrame
    n_shards: int


def _line_key(line: Column) -> Column:
    """16-byte hash of a stripped, lower-case line; null for a short one."""
    line = ascii_lower(F.btrim(line, F.lit(_STRIPPED)))
    return F.when(F.char_length(line) >= MIN_CHARS, F.unhex(F.md5(line.cast("binary"))))


def _lines_of(docs: DataFrame) -> DataFrame:
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    return docs.select("doc_id", F.explode(keys).alias("line")).where("line is not null")


def _shard(n: int) -> Column:
    return F.pmod(F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("long"), F.lit(n)).cast("int")


def _changed(lines: DataFrame, sign: int, n_shards: int) -> DataFrame:
    """One row per line: the change in its number of documents, and the largest id among them."""
    changes = lines.groupBy("line").agg((sign * F.count("*")).alias("change"), F.max("doc_id").alias("last"))
    return changes.withColumn("shard", _shard(n_shards))


#: Stands for the largest doc_id of a line that only documents without id have.
NO_ID = np.iinfo(np.int64).min


def _hashes(lines: np.ndarray) -> np.ndarray:
    return lines.view(np.uint64)[1::2]


def _update(shard: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply changed counts to one shard; ``last`` of the changes replaces the old value when documents leave."""
    row = shard.to_pylist()[0] if len(shard) else {"lines": b"", "documents": b"", "last": b"", "filter": b""}
    lines = np.frombuffer(row["lines"], "S16")
    documents = np.frombuffer(row["documents"], np.int64).copy()
    last = np.frombuffer(row["last"], np.int64).copy()
    known = CuckooFilter(np.frombuffer(row["filter"], np.uint16).reshape(-1, 4).copy()) if row["filter"] else CuckooFilter.of(np.zeros(0, np.uint64))
    changes = changes.sort_by("line")
    new = np.frombuffer(b"".join(changes["line"].to_pylist()), "S16")
    change = changes["change"].to_numpy()
    new_last = changes["last"].fill_null(NO_ID).to_numpy()

    maybe = np.flatnonzero(known.may_have(_hashes(new))) if len(lines) else np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(lines, new[maybe]), max(0, len(lines) - 1))
    held = lines[at] == new[maybe] if len(lines) else np.zeros(0, bool)
    maybe, at = maybe[held], at[held]
    documents[at] += change[maybe]
    last[at] = np.where(change[maybe] > 0, np.maximum(last[at], new_last[maybe]), new_last[maybe])
    gone = documents == 0
    known.remove(_hashes(lines[gone]))

    fresh = np.ones(len(new), bool)
    fresh[maybe] = False
    lines = np.concatenate([lines[~gone], new[fresh]])
    order = np.argsort(lines)
    lines = lines[order]
    if not known.add(_hashes(new[fresh])):
        known = CuckooFilter.of(_hashes(lines))
    documents = np.concatenate([documents[~gone], change[fresh]])[order]
    last = np.concatenate([last[~gone], new_last[fresh]])[order]
    number = shard["shard"][0] if len(shard) else changes["shard"][0]
    return pa.table(
        {
            "shard": pa.array([number.as_py()], pa.int32()),
            **{name: pa.array([x.tobytes()], pa.binary()) for name, x in (("filter", known.table), ("lines", lines), ("documents", documents), ("last", last))},
        }
    )


def _updated(shards: DataFrame, changes: DataFrame) -> DataFrame:
    return kept_table(shards.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_update, _SHARDS), "line_shards")


def new_index(docs: DataFrame) -> LineIndex:
    """An index of ``docs``."""
    lines = kept_table(_lines_of(docs), "document_lines")
    n_shards = max(1, -(-lines.count() // SHARD_LINES))
    empty = docs.sparkSession.createDataFrame([], _SHARDS)
    return LineIndex(lines, _updated(empty, _changed(lines, 1, n_shards)), n_shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after ``docs`` have joined; they must not be in it yet."""
    lines = kept_table(_lines_of(docs), "document_lines")
    return LineIndex(index.lines.union(lines), _updated(index.shards, _changed(lines, 1, index.n_shards)), index.n_shards)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index after the documents in ``doc_ids`` have left, as if they had never been in it."""
    ids = doc_ids.select("doc_id").distinct()
    left = index.lines.join(ids, "doc_id", "left_semi")
    stay = kept_table(index.lines.join(ids, "doc_id", "left_anti"), "document_lines")
    changes = _changed(left, -1, index.n_shards).drop("last")
    last = stay.join(changes.select("line"), "line", "left_semi").groupBy("line").agg(F.max("doc_id").alias("last"))
    return LineIndex(stay, _updated(index.shards, changes.join(last, "line", "left").select("line", "change", "last", "shard")), index.n_shards)


def repeated_lines(index: LineIndex) -> DataFrame:
    """``line`` and ``last``, the largest doc_id that holds it (``NO_ID`` if none does), of every line in at least ``MIN_DOCUMENTS`` documents."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                often = np.frombuffer(row["documents"], np.int64) >= MIN_DOCUMENTS
                lines = np.frombuffer(row["lines"], "V16")[often]
                yield pa.record_batch([pa.array([x.tobytes() for x in lines], pa.binary()), pa.array(np.frombuffer(row["last"], np.int64)[often])], ["line", "last"])

    return index.shards.mapInArrow(unpack, "line binary, last long")


@cache
def _among() -> Callable[..., Column]:
    """A function that tells for each of a document's keys whether it is in its second array. Built on first use, as it needs a session."""

    @F.arrow_udf("array<boolean>")
    def among(keys: pa.Array, some: pa.Array) -> pa.Array:
        out = []
        for own, few in zip(keys.to_pylist(), some.to_pylist()):
            few = set(few or ())
            out.append(None if own is None else [key in few for key in own])
        return pa.array(out, pa.list_(pa.bool_()))

    return among


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Documents without the lines that many share; the largest doc_id that holds such a line keeps it.

    ``docs`` must be in the index. Returns ``doc_id``, ``n_lines``, ``n_dropped``
    and ``kept``, the other lines joined by newlines. A null or empty text is one
    empty line. Every row counts as a document, so a row that repeats another
    adds to the counts of its lines, and rows with the same id are treated alike.
    A document without id never keeps a line that one with an id has. A line
    that only documents without id have stays in all of them.
    """
    dropped = (
        index.lines.join(repeated_lines(index).where(F.col("last") > NO_ID), "line")
        .where("doc_id IS NULL OR doc_id <> last")
        .groupBy(F.col("doc_id").alias("dropped_id"))
        .agg(F.collect_set("line").alias("dropped"))
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    keys = F.when(F.col("dropped").isNotNull(), F.transform("lines", _line_key))
    return (
        docs.select("doc_id", lines.alias("lines"))
        .join(dropped, F.expr("doc_id <=> dropped_id"), "left")
        .withColumn("goes", _among()(keys, "dropped"))
        .withColumn("stay", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line, n: ~F.get("goes", n))))
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"),
            F.array_join("stay", "\n").alias("kept"),
        )
    )
