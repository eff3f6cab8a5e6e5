"""Remove passages of 50 or more words that an earlier document already has.

Every window of 50 consecutive words gets a rolling hash. The documents are
dealt into parts of about equal bytes by ranges of doc_id. A part sends each of its distinct hashes
once, packed by hash range, to the task that counts the range, and gets back
the ones that an earlier part has too. Since all documents of an earlier part
have smaller ids, those windows go; inside a part the smallest doc_id is looked
up directly. Overlapping windows merge into maximal intervals of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.tokens import hash_windows, hash_words, split_words

WINDOW_WORDS = 50

#: Bytes of text in one part, which bounds the memory of a task, unless a single document, or equal ones with one id, are larger.
PART_BYTES = 12 << 20

#: Documents count in units of so many bytes when they are dealt into parts.
UNIT_BYTES = 512


def _part_of(docs: DataFrame) -> tuple[Column, np.ndarray]:
    """Number of the part that a document is in, and the place in doc_id order of each part; null ids come last.

    Parts are ranges of doc_ids with about equal bytes of text. An id whose
    rows fill several parts, as null may, has them dealt by text; these parts
    have the same place.
    """
    units = F.coalesce(F.ceil(F.octet_length("text") / UNIT_BYTES), F.lit(0)).cast("int")
    sized = docs.select("doc_id", units.alias("units"))
    with_id, without = sized.agg(*(F.sum(F.when(F.col("doc_id").isNull() == null, F.col("units"))) for null in (False, True))).first()
    parts, null_parts = (max(1, -(-(n or 0) * UNIT_BYTES // PART_BYTES)) for n in (with_id, without))
    cuts = []
    if parts > 1:
        shares = [k / parts for k in range(1, parts)]
        each = sized.select("doc_id", F.explode(F.array_repeat(F.lit(True), F.col("units"))))
        cuts = each.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0] or []
    ids, times = np.unique(np.array(cuts, dtype=np.int64), return_counts=True)
    ends = np.union1d(ids, ids[times > 1] - 1)  # an id that fills parts is a range of its own
    split = np.ones(len(ends) + 2, np.int64)
    split[np.searchsorted(ends, ids)] = np.where(times > 1, times + 1, 1)
    split[-1] = null_parts
    first = np.cumsum(split) - split

    @F.arrow_udf("int")
    def part(doc_id: pa.Array, text_hash: pa.Array) -> pa.Array:
        found = np.searchsorted(ends, doc_id.fill_null(0).to_numpy(zero_copy_only=False), side="left")
        found = np.where(doc_id.is_null().to_numpy(zero_copy_only=False), len(ends) + 1, found)
        return pa.array(first[found] + text_hash.to_numpy(zero_copy_only=False) % split[found], pa.int32())

    return part("doc_id", F.xxhash64("text") if split.max() > 1 else F.lit(0).cast("long")), np.repeat(np.arange(len(split)), split)


def _windows(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of each window of a batch, and where each document's words begin."""
    words = split_words(texts)
    hashes = hash_windows(hash_words(words), width)
    whole = np.ones(len(hashes), bool)  # windows that stay inside one document
    for edge in words.first[1:-1]:
        whole[max(0, edge - width + 1) : edge] = False
    starts = np.flatnonzero(whole)
    return hashes[starts], starts, words.first


def _starts_earlier(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True for windows whose hash a document with a smaller number in ``owner`` has too."""
    order = np.lexsort((owner, hashes))
    ordered = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = owner[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.empty(len(order), bool)
    out[order] = owner[order] > first
    return out


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Drop the words of each document that lie in a window which an earlier document has.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (intervals
    ``from`` the first to before the ``to`` word, none touching another) and
    ``kept``, the remaining words joined by single spaces. Earlier means a
    smaller doc_id; rows with equal ids don't remove each other's words, and
    rows without id come after all others. A null or empty text has no words.
    """
    part, places = _part_of(docs)
    parts = len(places)
    dealt = docs.select("doc_id", "text").withColumn("part", part)

    def distinct_hashes(table: pa.Table) -> pa.Table:
        hashes = np.unique(_windows(table["text"], width)[0])
        ranges = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        edges = np.searchsorted(ranges, np.arange(parts + 1, dtype=np.uint64))
        rows = [(k, hashes[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.table(
            {"range": pa.array([k for k, _ in rows], pa.int32()), "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int32()), "hashes": pa.array([h for _, h in rows], pa.binary())}
        )

    def in_earlier_parts(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        blocks = [np.frombuffer(block, np.uint64) for block in table["hashes"].to_pylist()]
        sizes = [len(block) for block in blocks]
        repeated = _starts_earlier(np.concatenate(blocks), np.repeat(places[table["part"].to_numpy()].astype(np.int32), sizes))
        found = [block[mask].tobytes() for block, mask in zip(blocks, np.split(repeated, np.cumsum(sizes)[:-1]))]
        return pa.table({"part": table["part"], "hashes": pa.array(found, pa.binary())}).filter(pa.array([len(f) > 0 for f in found]))

    def without_repeats(table: pa.Table, earlier: pa.Table) -> pa.Table:
        hashes, starts, first = _windows(table["text"], width)
        ids = table["doc_id"].combine_chunks()
        _, order = np.unique(ids.fill_null(0).to_numpy(zero_copy_only=False), return_inverse=True)
        order = np.where(ids.is_null().to_numpy(zero_copy_only=False), len(ids), order)
        owner = order[np.searchsorted(first, starts, side="right") - 1]
        known = np.frombuffer(b"".join(earlier["hashes"].to_pylist()), np.uint64)
        gone = starts[_starts_earlier(hashes, owner) | np.isin(hashes, known)]
        depth = np.zeros(first[-1] + width + 1, np.int32)
        depth[gone] += 1
        depth[gone + width] -= 1  # windows of a document start at different words
        covered = np.cumsum(depth)[: first[-1]] > 0
        kept, removed = [], []
        for text, a, b in zip(table["text"].cast(pa.binary()), first, first[1:]):
            cover = covered[a:b]
            words = (text.as_py() or b"").split()
            kept.append(b" ".join(compress(words, ~cover) if cover.any() else words))
            edges = np.flatnonzero(np.diff(cover, prepend=False, append=False)) if cover.any() else cover[:0]
            removed.append([{"from": x, "to": y} for x, y in edges.reshape(-1, 2).tolist()])
        total = np.concatenate([[0], np.cumsum(covered)])
        columns = [ids, pa.array(np.diff(first)), pa.array(total[first[1:]] - total[first[:-1]]), pa.array(removed, spans), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "removed", "kept"])

    spans = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
    repeated = (
        dealt.groupBy("part")
        .applyInArrow(distinct_hashes, "range int, part int, hashes binary")
        .groupBy("range")
        .applyInArrow(in_earlier_parts, "part int, hashes binary")
    )
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_words long, n_removed long, removed array<struct<from: long, to: long>>, kept string"
    return dealt.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(without_repeats, schema)
