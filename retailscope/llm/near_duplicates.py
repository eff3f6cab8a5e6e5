"""Group documents whose SimHash fingerprints differ in at most two bits.

A 64-bit fingerprint is cut into two halves. Of two fingerprints that differ in
at most two bits, one half differs in at most one, so they share a signature: a
half with that bit taken out. Each distinct fingerprint is indexed under all 64
signatures, equal signatures are joined and the distance is verified.

Many near copies can share one signature, and their pairs would grow with the
square of the group. The members of such crowded signatures are linked through
the values next to them instead: two fingerprints differ in at most two bits
exactly when some value is within one bit of both, and at most 65 fingerprints
are within one bit of any value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.components import components
from retailscope.llm.text import kept_table

#: Words of a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

SEED = 42

#: Fingerprints under one signature that are compared pair by pair.
CROWDED = 16

#: Shingles whose bits are counted at a time, so a very long text takes no more memory.
_AT_A_TIME = 1 << 15


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number; 0 without words.

    A bit is 1 if it is set in the XXH64 of more than half of the shingles.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:n]
    ends = ends[-n:]
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _AT_A_TIME):
        shingles = zip(starts[at : at + _AT_A_TIME].tolist(), ends[at : at + _AT_A_TIME].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in shingles], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [simhash(text.as_py(), shingle_words) for text in texts]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(of, rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def similar_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``MAX_DISTANCE`` bits into the same components."""
    low = F.col("bit") < 32
    half = F.when(low, F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned("fingerprint", 32))
    without = half.bitwiseAND(F.expr("~shiftleft(1L, bit % 32)"))
    signed = distinct.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).select(
        F.expr("shiftleft(cast(bit AS long), 32)").bitwiseOR(without).alias("signature"), "fingerprint"
    )
    shared = kept_table(
        signed.withColumn("members", F.count("*").over(Window.partitionBy("signature"))).where("members > 1"), "shared_signatures"
    )
    few = shared.where(F.col("members") <= CROWDED)
    pairs = (
        few.select("signature", F.col("fingerprint").alias("a"))
        .join(few.select("signature", F.col("fingerprint").alias("b")), "signature")
        .where(f"a < b AND bit_count(a ^ b) <= {MAX_DISTANCE}")
        .select("a", "b")
    )
    crowd = shared.where(F.col("members") > CROWDED).select("fingerprint").distinct()
    next_to = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    through = (
        crowd.withColumn("value", F.explode(F.concat(F.array("fingerprint"), next_to)))
        .groupBy("value")
        .agg(F.collect_set("fingerprint").alias("near"))  # 65 at most
        .where(F.size("near") > 1)
        .select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
        .where("a <> b")
    )
    return pairs.union(through)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the
    smallest doc_id that links of at most ``MAX_DISTANCE`` differing bits lead
    to. Null and empty texts have fingerprint 0 and are linked like any other.
    Every row comes back, also one that repeats another; rows without doc_id
    are grouped too but never name a group, unless all of it is without.
    """
    marked = kept_table(fingerprints(docs, shingle_words), "fingerprints")
    distinct = kept_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    linked = components(similar_fingerprints(distinct.select("fingerprint")))
    grouped = linked.join(distinct, F.col("node") == F.col("fingerprint")).select("fingerprint", "component", "first_id")
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("group_id"))
    groups = distinct.join(grouped.join(firsts, "component").select("fingerprint", "group_id"), "fingerprint", "left")
    return marked.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
