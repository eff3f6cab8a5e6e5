"""Turn raw documents into a training corpus: five stages, each over all that the one before kept.

Documents without a clear language go, one document of each group of near
duplicates stays, documents with benchmark passages go, the sources are mixed
to their target weights, and the result is put into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import decontaminate, language, mixing, near_duplicates, shards
from retailscope.llm.text import kept_table
from retailscope.sources.storage import new_run_dir, passing_tables, write_table
from retailscope.sources.tables import table_path


def _key(docs: DataFrame) -> Column:
    """A key that only equal rows share. It sorts by doc_id, rows without one last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("row_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with their key as doc_id."""
    return docs.withColumn("doc_id", _key(docs))


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is the doc_id of a row of ``wanted``."""
    keyed = docs.select(F.struct("*").alias("row"), _key(docs).alias("key"))
    return keyed.join(wanted.select(F.col("doc_id").alias("key")).distinct(), "key", "left_semi").select("row.*")


def _repeated(docs: DataFrame, wanted: DataFrame, copies: Column) -> DataFrame:
    """Rows of ``docs`` repeated: equal rows come back ``copies`` times in all, an aggregate of their rows in ``wanted``."""
    keyed = docs.select(F.struct("*").alias("row"), _key(docs).alias("key"))
    totals = wanted.groupBy(F.col("doc_id").alias("key")).agg(copies.cast("int").alias("copies"), F.count("*").alias("rows"))
    totals = kept_table(totals.where("copies > 0"), "corpus_copies")
    # of equal rows, one stands for all
    single = keyed.join(totals.where("rows = 1"), "key")
    equal = keyed.join(totals.where("rows > 1"), "key").dropDuplicates(["key"])
    return single.union(equal).select(F.explode(F.expr("array_repeat(row, copies)")).alias("row")).select("row.*")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; those without letters or between two languages go."""
    found = language.identify_languages(_keyed(docs), language.train(docs, F.lit(True)))
    return _only(docs, found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, with the smallest doc_id."""
    firsts = near_duplicates.near_duplicate_groups(_keyed(docs)).where("doc_id = component_id")
    return _repeated(docs, firsts, F.max(F.lit(1)))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that aren't contaminated with passages of the benchmark."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _only(docs, decontaminate.benchmark_overlap(_keyed(docs), items).where(~F.col("contaminated")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source comes near its target number of words."""
    copies = F.expr("if(size = 0, 1, round(taken / size))").cast("int")
    return _repeated(docs, mixing.mix_sources(_keyed(docs)), F.sum(copies))


def put_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, each with its shard and its place in it."""
    columns = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")]
    return shards.assign_shards(docs, whole=True).select(*columns, "shard", "slot")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again as the next one's input, the last one by shard."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    result = new_run_dir(spark, "corpus")
    with passing_tables(spark):  # only the corpus stays in the shared folder
        for name, stage in STAGES[:-1]:
            out = new_run_dir(spark, f"corpus_{name}")
            with passing_tables(spark):
                found = stage(spark, docs, sf_dir)
                write_table(found, out)
            docs = spark.read.schema(found.schema).parquet(out)
        corpus = STAGES[-1][1](spark, docs, sf_dir)
        write_table(corpus, result, ("shard",))
    return spark.read.schema(corpus.schema).parquet(result).select(*corpus.columns)
