"""Column expressions for texts, and tables kept between the steps of a job."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.sources.storage import new_run_dir, write_table

#: Words are separated by runs of space and tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter, so an accented capital stays as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def n_words(text: Column, separators: str = SPACES) -> Column:
    """Number of words between ``separators``; null has none."""
    # splitting takes time in proportion to the text; regexp_count copies the text for every match
    return F.coalesce(F.size(F.filter(F.split(text, separators), lambda word: word != "")), F.lit(0)).cast("long")


def kept_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The steps that follow read the small table again instead of the texts, and
    a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def sorted_table(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Write ``df`` sorted over all its files, with ``at``, a number that rises in that order (with gaps between files).

    Spark cuts the order into ranges of about equal size, so no task sorts the
    whole table or all rows with one value of the first column.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return kept_table(ranges.withColumn("at", F.monotonically_increasing_id()), name)


def numbered_table(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``df`` written with ``number``, which counts its rows from 1 in the given order without gaps."""
    rows = sorted_table(df, name, *order)
    file = F.shiftright("at", 33)  # the partition that numbered the row
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(file.alias("file")).agg(F.count("*").alias("n"))
    first = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.col("at").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(first), file == F.col("file")).select(*df.columns, (F.col("first") + own + 1).alias("number"))
