"""Mix sources towards target weights, with repeats of small sources and a part of large ones.

Each source gets a target number of words. A fixed number of equal-word slots
is dealt to the sources by a low-discrepancy sequence: the multiples of the
golden ratio, read against the running totals of the targets, so every stretch
of the mix is close to the targets. A source's documents, shuffled, form a
stream that holds every document twice, which is the most that a document may
be repeated. The source takes exactly its target from the start of the stream,
in blocks of one slot's length and a last one with what remains. Its n-th slot
takes its n-th block, and with it the documents that the block overlaps; blocks beyond its slots share slots of other sources, so
a source with less than a slot is mixed in too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.text import kept_table, n_words

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)

#: Words of the mix as a share of all words, and how often a source may be repeated.
MIX_SHARE = 1.5
PASSES = 2

#: Slots of the mix at most; their length grows with the corpus. They only decide the order, not how much a source gives.
MAX_SLOTS = 1 << 17

#: Parts of a source's shuffled stream that are put in order side by side.
PARTS = 4096

_GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix should take of each source.

    ``sizes`` has one row per source: ``source`` (null sorts last) and
    ``source_size``. A target stops at ``PASSES`` times the source's size, and
    what is above is shared by weight among the others until none is above.
    Adds ``target`` and ``rank``, the source's number in code-point order.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    every = Window.partitionBy()
    # sources reach their limit in this order as the words per unit of weight rise
    rising = Window.orderBy("full_at", "rank")
    ranked = (
        sizes.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(weights, F.col("rank") % len(WEIGHTS)))
        .withColumn("full_at", PASSES * F.col("source_size") / F.col("weight"))
        .withColumn("wanted", MIX_SHARE * F.sum("source_size").over(every))
        .withColumn("full", F.coalesce(PASSES * F.sum("source_size").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open", F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.col("full")) / F.col("open"))
    )
    first_open = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")), F.when(F.col("level") <= F.col("full_at"), F.col("full_at")))
    return ranked.withColumn("level", first_open.over(every)).select(
        "source",
        "source_size",
        "rank",
        F.least(PASSES * F.col("source_size").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target"),
    )


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Which source fills each of ``slots`` slots: ``slot``, ``rank`` of the source, and ``block``, the source's count so far."""
    spark = targets.sparkSession
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    starts = targets.where("target > 0").select(
        (F.coalesce(F.sum("target").over(before), F.lit(0.0)) / F.sum("target").over(Window.partitionBy())).alias("point"),
        F.lit(None).cast("long").alias("slot"),
        "rank",
    )
    points = spark.range(slots).select(
        ((F.col("id") + 0.5) * _GOLDEN % 1.0).alias("point"), F.col("id").alias("slot"), F.lit(None).cast("int").alias("rank")
    )
    # a point belongs to the last source that starts at or before it
    so_far = Window.orderBy("point", F.col("slot").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        starts.union(points)
        .withColumn("rank", F.last("rank", ignorenulls=True).over(so_far))
        .where("slot is not null")
        .withColumn("block", F.row_number().over(Window.partitionBy("rank").orderBy("slot")).cast("long") - 1)
    )


def block_slots(targets: DataFrame, slots: int, length: int) -> DataFrame:
    """The slot of every block of ``length`` words, or less for the last, that each source gives: ``rank``, ``block`` and ``slot``.

    Blocks that the schedule has no slot for are spread between the source's
    last slot and the end of the mix, each source from a point of its own.
    """
    dealt = kept_table(slot_schedule(targets, slots), "mix_slots")  # at most MAX_SLOTS rows
    ends = dealt.groupBy("rank").agg(F.count("*").alias("given"), F.max("slot").alias("last"))
    beyond = (
        targets.where("quota > 0")
        .select("rank", F.expr(f"(quota - 1) div {length} + 1").alias("blocks"))
        .join(ends, "rank", "left")
        .withColumns({"given": F.coalesce("given", F.lit(0)), "last": F.coalesce("last", F.lit(-1))})
        .where("blocks > given")
        .withColumn("block", F.explode(F.expr("sequence(given, blocks - 1)")))
        .withColumn("share", (F.col("block") - F.col("given") + (F.col("rank") + 0.5) * _GOLDEN % 1.0) / (F.col("blocks") - F.col("given")))
        .withColumn("slot", F.least(F.lit(slots - 1), F.col("last") + 1 + F.floor((slots - 1 - F.col("last")) * F.col("share"))))
    )
    return dealt.select("rank", "block", "slot").union(beyond.select("rank", "block", "slot"))


def mix_sources(docs: DataFrame, seed: int = 1) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the
    document's source), ``taken`` (words that the mix takes, repeats counted;
    those of a source add up to its target, rounded to a whole word) and
    ``first_slot``, where the document first comes up (null if it doesn't).
    One row comes back for each row of ``docs``: repeated rows are mixed as
    documents of their own, a null source is a source, and a text without words
    is never taken. The same table and seed give the same mix.
    """
    sized = kept_table(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix_rows")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = kept_table(targets.withColumn("quota", F.round("target").cast("long")), "mix_targets")
    wanted = targets.agg(F.sum("target")).first()[0] or 0
    length = max(1, -int(-wanted // MAX_SLOTS))  # words of a slot
    slots = kept_table(block_slots(targets, -int(-wanted // length), length), "mix_blocks")

    # the place of each document in its source's shuffled stream
    shuffled = sized.withColumn("at", F.xxhash64("doc_id", F.lit(seed))).withColumn("part", F.pmod("at", F.lit(PARTS)))
    parts = shuffled.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        parts.withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(targets, parts.source.eqNullSafe(targets.source))
        .select(parts.source, "part", "offset", "rank", "source_size", "target", "quota")
    )
    within = Window.partitionBy("source", "part").orderBy("at", "doc_id", "size")
    placed = (
        shuffled.withColumn("words_before", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .alias("d")
        .join(parts.alias("p"), F.expr("d.source <=> p.source AND d.part = p.part"))
        .select("doc_id", "size", "rank", "source_size", "target", "quota", (F.col("offset") + F.col("words_before")).alias("start"))
    )
    # where each pass over the stream has the document, as far as the source's blocks reach
    places = F.expr(f"""filter(
        transform(sequence(0, {PASSES - 1}), k -> struct(start + k * source_size AS begin, least(start + k * source_size + size, quota) AS end)),
        place -> place.begin < place.end)""")
    row = ["doc_id", "size", "rank", "start", "source_size", "target"]
    overlaps = (
        placed.where("size > 0")
        .select(*row, F.explode_outer(places).alias("place"))
        .select(*row, "place", F.explode_outer(F.expr(f"sequence(place.begin div {length}, (place.end - 1) div {length})")).alias("block"))
        .join(slots, ["rank", "block"], "left")
    )
    words = F.when(F.col("slot").isNotNull(), F.expr(f"least(place.end, (block + 1) * {length}) - greatest(place.begin, block * {length})"))
    found = overlaps.groupBy(*row).agg(F.coalesce(F.sum(words), F.lit(0)).cast("long").alias("taken"), F.min("slot").alias("first_slot"))
    empty = placed.where("size = 0").select(*row, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("first_slot"))
    return found.union(empty).select("doc_id", "size", "source_size", "target", "taken", "first_slot")
