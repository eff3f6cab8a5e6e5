"""Structured Streaming ingestion of page views.

The page-view feed is redelivered at times (the same event id again, later)
and can arrive up to 72 hours late. ``ingest_page_views`` reads the feed as a
stream and appends each view once to a deduplicated table, partitioned by
event date. Each micro-batch

1. keeps the first-arrived copy of every event id in the batch,
2. drops event ids the table already holds (an anti join on event id and
   event date, so only the batch's dates are read), and
3. appends the rest.

Because step 2 reads the table it writes, a batch that is re-run after a
failure appends nothing twice; together with the stream checkpoint this gives
exactly-once output across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from retailscope.operators import funnel as FN
from retailscope.sources.tables import PAGE_VIEWS, table_path

VIEWS_DIR = "views"
CHECKPOINT_DIR = "_checkpoint"

STORED_VIEWS = StructType(PAGE_VIEWS.fields + [StructField("event_date", DateType())])


def stream_source(source_dir: str, name: str) -> str:
    """Path the file stream source watches for table ``name``.

    The file source watches folders; a table stored as one file is watched
    through a glob that matches only that file.
    """
    path = table_path(source_dir, name)
    if os.path.isfile(path):
        folder, file = os.path.split(path)
        return f"{folder}/[{file[0]}]{file[1:]}"
    return path


def read_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(source_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def stored_on_batch_dates(stored: DataFrame, batch: DataFrame, date_col: str, columns: list[str]) -> DataFrame:
    """The stored rows of the dates present in the batch.

    A semi join with the batch's distinct dates lets Spark prune the stored
    table's date partitions at run time, so a micro-batch reads only the days
    it touches. The dates of one batch number at most the days it spans.
    """
    dates = F.broadcast(batch.select(date_col).distinct())
    return stored.select(*columns, date_col).join(dates, date_col, "left_semi")


def append_new_views(batch: DataFrame, table: str) -> DataFrame:
    """Append the batch's views that the table does not hold yet; returns the batch's first copies."""
    spark = batch.sparkSession
    first = FN.dedup_views(batch).withColumn("event_date", F.to_date("event_time"))
    stored = read_if_present(spark, table, STORED_VIEWS)
    if stored is not None:
        fresh = first.join(stored_on_batch_dates(stored, first, "event_date", ["event_id"]), ["event_id", "event_date"], "left_anti")
    else:
        fresh = first
    fresh.select(*STORED_VIEWS.fieldNames()).write.mode("append").partitionBy("event_date").parquet(table)
    return first


def read_views_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STORED_VIEWS).parquet(table).select(*PAGE_VIEWS.fieldNames())


def _run(query_writer, checkpoint: str):
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def ingest_page_views(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) the deduplicating ingestion until the feed is consumed; returns the table path."""
    table = f"{out_dir}/{VIEWS_DIR}"
    stream = read_stream(spark, source_dir, "page_views", PAGE_VIEWS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: append_new_views(batch, table))
    _run(writer, f"{out_dir}/{CHECKPOINT_DIR}")
    return table


def collect_arrived_views(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) a stream that stores every view as it arrived, copies included, each exactly once; returns the table path."""
    table = f"{out_dir}/arrived"
    stream = read_stream(spark, source_dir, "page_views", PAGE_VIEWS, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").option("path", table), f"{out_dir}/{CHECKPOINT_DIR}")
    return table


def read_arrived_views(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(PAGE_VIEWS).parquet(table)
