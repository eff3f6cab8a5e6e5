"""Find documents that contain passages of benchmark items.

Each item is cut into windows of 13 consecutive words; a shorter item is one
window. A window can only occur in a document where its rarest word does, so
that word alone is joined with the words of the documents. A candidate place
must leave room for the whole window, and then every word is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.text import ascii_lower, kept_table, n_words

#: Runs of ASCII characters other than digits and letters separate words; all other characters make them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOW_WORDS = 13

#: Windows, or words of windows, that are sent to every executor at a time. A larger benchmark is searched in several blocks.
BLOCK_ROWS = 200_000

#: A document is contaminated when at least one in this many of its words lies in a benchmark window.
WORDS_PER_HIT = 20


def benchmark_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``item_id`` and ``window`` (its lower-case words, joined by spaces) for every window of every item."""
    return (
        items.select("item_id", F.filter(F.split(ascii_lower(F.col("text")), SEPARATORS), lambda w: w != "").alias("words"))
        .where(F.size("words") > 0)
        .withColumn("at", F.explode(F.expr(f"sequence(0, greatest(size(words) - {width}, 0))")))
        .select("item_id", F.expr(f"array_join(slice(words, at + 1, {width}), ' ')").alias("window"))
        .distinct()
    )


def _in_blocks(rows: DataFrame, key: str) -> list[DataFrame]:
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    return [F.broadcast(rows.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block)) for block in range(blocks)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _document_words(docs: DataFrame, *carried: str | Column) -> DataFrame:
    """One row per word: ``at`` (its place among ``words``) and ``word``, in lower case."""
    return (
        docs.withColumn("words", F.split("text", SEPARATORS))
        # the outer form, since the other one adds a filter that splits each text again
        .select(*carried, F.posexplode_outer("words").alias("at", "word"))
        .withColumn("word", ascii_lower(F.col("word")))
    )


def _with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct window with ``word``, its rarest in the documents, and that word's ``offset``."""
    words = windows.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    vocabulary = kept_table(words.select("word").distinct(), "benchmark_words")
    counts = _union([_document_words(docs).join(part, "word").groupBy("word").count() for part in _in_blocks(vocabulary, "word")])
    return (
        words.join(counts, "word")
        .groupBy("window")
        .agg(F.count("*").alias("found"), F.min(F.struct("count", "word", "offset")).alias("rarest"))
        .withColumn("length", F.size(F.split("window", " ")))
        .where("found = length")  # else some word occurs nowhere, and so neither does the window
        .select("window", "length", "rarest.word", "rarest.offset")
    )


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a window occurs: ``doc_id``, ``text_hash``, ``start``, ``window`` and its ``length``."""
    distinct = windows.select("window").distinct()
    searched = kept_table(_with_rarest_word(distinct, docs), "benchmark_windows")
    words = _document_words(docs, "doc_id", F.xxhash64("text").alias("text_hash"), "words")
    start = F.col("at") - F.col("offset")
    found = []
    for block in _in_blocks(searched, "window"):
        near = words.join(block, "word").where((start >= 0) & (start + F.col("length") <= F.size("words")))
        # expressions that compile: else every candidate would carry a copy of the whole text to the next step
        same = ascii_lower(F.array_join(F.slice("words", start + 1, F.col("length")), " ")) == F.col("window")
        found.append(near.where(same).select("doc_id", "text_hash", start.alias("start"), "window", "length"))
    return _union(found)


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document lies in benchmark windows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of
    any window), ``item_ids`` (items with such windows, sorted as strings) and
    ``contaminated``. A null or empty text has no words and no hits, and a null
    or empty item has no windows. Every row of ``docs`` gives one row, also
    when it repeats another. An item without id counts for ``n_hit`` only.
    """
    windows = kept_table(benchmark_windows(items), "benchmark_item_windows")
    found = kept_table(find_windows(docs, windows).distinct(), "benchmark_hits")
    # a document has at most as many places as words, and few windows start at each
    places = F.transform(F.collect_set(F.struct("start", "length")), lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1))
    hits = found.groupBy("doc_id", "text_hash").agg(F.size(F.array_distinct(F.flatten(places))).cast("long").alias("n_hit"))
    named = (
        found.select("doc_id", "text_hash", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words(F.col("text"), SEPARATORS).alias("n_words"))
    for part in (hits, named):
        part = part.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
        sized = sized.join(part, F.expr("doc_id <=> found_id AND text_hash = found_hash"), "left").drop("found_id", "found_hash")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sized.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
