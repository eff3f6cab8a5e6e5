"""Find names that look like misspellings of more common ones.

Two names that differ in at most two letters have a version in common: each
with at most two letters left out. Names are joined on these versions, and only
the pairs found are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters to insert, delete or replace at most, and the share of the longer name that they may be.
MAX_DISTANCE = 2
LETTERS_PER_CHANGE = 3


def _shortened(names: str) -> str:
    """SQL for all versions of the strings in the array ``names`` with one letter left out."""
    without = "concat(left(word, place - 1), substr(word, place + 1))"
    return f"flatten(transform({names}, word -> if(word = '', array(), transform(sequence(1, length(word)), place -> {without}))))"


def name_suggestions(names: DataFrame) -> DataFrame:
    """Names with an at least equally common name that is spelt alike.

    ``names`` has ``column_name`` and ``name``, one row for each time a name
    occurs in that column. Names are compared without outer spaces and in lower
    case; null and blank ones are left out. Returns ``column_name``, ``name``,
    ``suggestion``, their ``distance`` and how often both occur.
    """
    counts = names.where("trim(name) <> ''").groupBy("column_name", "name").agg(F.count("*").alias("name_rows"))
    counts = counts.withColumn("spelling", F.lower(F.trim("name")))
    spellings = counts.select("column_name", "spelling").distinct()
    # names of a letter have no partner, those of two or three can only differ in one letter
    one, two = _shortened("array(spelling)"), _shortened(f"array_distinct({_shortened('array(spelling)')})")
    versions = F.expr(f"array_distinct(concat(array(spelling), if(length(spelling) > 1, {one}, array()), if(length(spelling) > 3, {two}, array())))")
    versions = spellings.withColumn("version", F.explode(F.transform(versions, lambda version: F.xxhash64(version))))
    pairs = versions.alias("a").join(versions.alias("b"), ["column_name", "version"]).where("a.spelling < b.spelling")
    distance = F.levenshtein("spelling", "other", MAX_DISTANCE)  # -1 if more
    alike = (
        pairs.select("column_name", F.col("a.spelling").alias("spelling"), F.col("b.spelling").alias("other"))
        .distinct()
        .withColumn("distance", distance)
        .where((F.col("distance") >= 0) & (F.col("distance") * LETTERS_PER_CHANGE <= F.greatest(F.length("spelling"), F.length("other"))))
    )
    alike = alike.union(alike.select("column_name", "other", "spelling", "distance")).union(
        spellings.select("column_name", "spelling", "spelling", F.lit(0))
    )
    suggested = counts.select("column_name", F.col("spelling").alias("other"), F.col("name").alias("suggestion"), F.col("name_rows").alias("suggestion_rows"))
    return (
        counts.join(alike, ["column_name", "spelling"])
        .join(suggested, ["column_name", "other"])
        .where("name <> suggestion AND suggestion_rows >= name_rows")
        .select("column_name", "name", "suggestion", "distance", "name_rows", "suggestion_rows")
    )
