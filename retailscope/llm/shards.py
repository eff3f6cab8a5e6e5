"""Cut a corpus into shards of nearly equal bytes that never separate equal texts.

Texts are hashed into a fixed number of atomic groups, ordered by hash value.
The smallest shard capacity for which a greedy walk over the group sizes needs
no more than the wanted number of shards is found by binary search, and the
groups are cut at that capacity. Only the group sizes, a bounded list, meet in
one row; documents are numbered inside their shard in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.text import kept_table

#: Bits of the text hash that name an atomic group. More groups cut finer; equal texts always share one.
GROUP_BITS = 14

#: Each group's documents are numbered in this many parts, so a text stored very often is no single task.
PARTS = 256

#: Bytes that a document takes besides its text.
OVERHEAD = 8


def _last(bound: str) -> str:
    """SQL for the index of the last entry of the ascending array ``ends`` that is at most ``bound``."""
    return (
        f"aggregate(sequence({GROUP_BITS}, 0, -1), 0, (i, b) -> "
        f"if(get(ends, i + shiftleft(1, b)) <= {bound}, i + shiftleft(1, b), i))"
    )


def shard_ends(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Where to cut ordered groups so that the largest shard is as small as possible.

    ``sizes`` has one row per atomic group: ``group`` (the order) and ``size``.
    Returns one row with ``capacity``, the size of the largest shard that the
    search allows, and ``cuts``: the running total of sizes at the end of each
    shard. Within that capacity, every cut is put at an even share of what
    is left, so the last shard isn't the short one. Without groups, no row.
    """
    running = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        sizes.withColumn("end", F.sum("size").over(running))
        .agg(F.array_sort(F.collect_list("end")).alias("ends"), F.max("size").alias("largest"), F.sum("size").alias("total"))
        .where("total is not null")
        .withColumn("ends", F.expr("concat(array(0L), ends)"))
    )
    # every shard but the last is filled while the next group still fits
    fits = (
        f"aggregate(sequence(1, {n_shards}), 0L, (done, shard) -> get(ends, {_last('done + (s.low + s.high) div 2')})) = total"
    )
    search = f"""aggregate(
        sequence(1, 63),
        struct(greatest(largest, total div {n_shards}) AS low, largest + total div {n_shards} + 1 AS high),
        (s, step) -> CASE
            WHEN s.low >= s.high THEN s
            WHEN {fits} THEN struct(s.low AS low, (s.low + s.high) div 2 AS high)
            ELSE struct((s.low + s.high) div 2 + 1 AS low, s.high AS high) END,
        s -> s.high)"""
    # earliest[k]: the first cut after which k more shards hold the rest
    earliest = f"""aggregate(
        sequence(1, {n_shards}), array(total),
        (cuts, k) -> concat(cuts, array(if(element_at(cuts, -1) <= capacity, 0L,
            get(ends, 1 + {_last('element_at(cuts, -1) - capacity - 1')})))))"""
    share = f"element_at(cuts, -1) + (total - element_at(cuts, -1)) div ({n_shards} + 1 - k)"
    cuts = f"""aggregate(
        sequence(1, {n_shards}), array(0L),
        (cuts, k) -> concat(cuts, array(greatest(
            get(earliest, {n_shards} - k),
            least(get(ends, {_last('element_at(cuts, -1) + capacity')}),
                  get(ends, {_last(share)}))))),
        cuts -> slice(cuts, 2, {n_shards}))"""
    return (
        ends.withColumn("capacity", F.expr(search))
        .withColumn("earliest", F.expr(earliest))
        .select("capacity", F.expr(cuts).alias("cuts"))
    )


def assign_shards(docs: DataFrame, n_shards: int = 24, whole: bool = False) -> DataFrame:
    """The shard and the place in it of every document, by ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``OVERHEAD``),
    ``text_crc32``, ``shard`` from 0 and ``slot``, which counts from 0 in each
    shard without gaps. A null text counts as an empty one.
    Every row gets a place, also one that repeats another or has no doc_id.
    With fewer groups than shards, some shards stay empty; an empty table gives
    an empty result. With ``whole``, the column ``row`` holds the document itself.
    """
    row = [F.struct("*").alias("row")] if whole else []
    text = F.coalesce("text", F.lit(""))
    rows = kept_table(
        docs.select(
            "doc_id",
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("group"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
            *row,
        ),
        "shard_rows",
    )
    cells = rows.groupBy("group", "part").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sizes = cells.groupBy("group").agg(F.sum("size").alias("size"))
    running = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, 0)
    groups = (
        sizes.withColumn("end", F.sum("size").over(running))
        .withColumn("cuts", shard_ends(sizes, n_shards).select("cuts").scalar())
        .select("group", F.expr("size(filter(cuts, cut -> cut < end))").alias("shard"))
    )
    before = Window.partitionBy("shard").orderBy("group", "part").rowsBetween(Window.unboundedPreceding, -1)
    places = cells.join(F.broadcast(groups), "group").select(
        "group", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0).cast("long")).alias("first")
    )
    within = Window.partitionBy("group", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("nth", F.row_number().over(within))
        .join(places, ["group", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"), *["row"] * whole)
    )
