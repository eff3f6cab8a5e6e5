"""Text jobs: each applies one operator to a whole raw table.

Every job takes ``(spark, source_dir)`` and returns one row per document (or
page) with the operator's decision and digests of its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import archives, bit_slices, decontaminate, importance, language, language_model, line_dedup, mixing, near_duplicates, passages, repetition, shards
from retailscope.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def equal_byte_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents in 24 shards of nearly equal bytes; equal texts share a shard."""
    placed = shards.assign_shards(_table(spark, source_dir, "documents"), n_shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of each document."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = decontaminate.benchmark_overlap(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates_by_simhash(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document, from fingerprints that differ in at most two bits."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _held_out(parts: int) -> Column:
    """True for the documents that models don't learn from, one in ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    found = language.identify_languages(docs, language.train(docs, ~_held_out(5)))
    return found.select("doc_id", _held_out(5).alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document left after removing passages that an earlier document has."""
    found = passages.remove_repeated_passages(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of each document and whether its repeated passages let it stay."""
    return repetition.quality_counts(_table(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC packages and list the records read back from them."""
    records = archives.read_archives(archives.write_archives(_table(spark, source_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of each document left after dropping long lines that at least five documents share."""
    docs = _table(spark, source_dir, "documents")
    found = line_dedup.drop_repeated_lines(docs, line_dedup.new_index(docs))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of each document, learned from nine tenths of them."""
    docs = _table(spark, source_dir, "documents")
    model = language_model.train(docs.where(~_held_out(10)))
    return language_model.score_texts(docs, model).select(
        "doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def target_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tenth of the documents drawn for likeness to the benchmark, with every document's weight and score."""
    docs, target = _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")
    return importance.resample(docs, target, max_words=1)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", bit_slices.quantised("embedding", 1024).alias("vector"))
    return bit_slices.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)
