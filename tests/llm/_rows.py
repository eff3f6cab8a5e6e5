"""Small documents made up for the tests, odd ones included, and plain-Python word rules."""

import random
import re

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, part int, size string, words string, owner string"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
STRIPPED = " \t\n\x0b\x0c\r"


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts(n=60, seed=1):
    """Texts of invented words, with shared passages and lines, and odd ones at the end."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeioukstrnÉß") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    def some(k):
        return " ".join(rng.choice(vocabulary) for _ in range(k))

    passage, line = some(70), "  A Line That many documents " + some(5) + " share\t"
    out = []
    for k in range(n):
        parts = [some(rng.randint(5, 120)) for _ in range(3)]
        if k % 5 == 0:
            parts.insert(rng.randint(0, 3), passage)
        if k % 4 == 0:
            parts.insert(rng.randint(0, 3), rng.choice([line, line.upper().replace("É", "é")]))
        out.append(("\n" if k % 2 else " \n ").join(parts))
    return [*out, out[3], out[3], None, "", " \n\t", "1 2 3", "word", "x " * 3000, "\n" * 50]


def documents(spark, rows=None):
    """A table of (doc_id, text) rows with more columns, whose names the operators use themselves."""
    rows = list(enumerate(texts())) if rows is None else rows
    data = [(i, t, ("en", "de", None)[k % 3], ("web", "books", None, "Web")[k % 4], 1, "s", "w", "o") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def with_odd_rows(spark):
    """The documents with a row repeated and two rows without id."""
    docs = documents(spark)
    return docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id IN (3, 7)").withColumn("doc_id", F.lit(None).cast("long")))


def by_id(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in df.collect()}
