"""Structured Streaming parse of the marketplace price feed.

Every micro-batch keeps one copy of each submission (rows equal in every
column but the arrival time), drops submissions the table already holds and
appends the rest, parsed. The anti join reads only the offer dates present
in the batch, because a redelivered row repeats its ``offered_at``. As with
the page views, reading the output before appending makes a re-run batch a
no-op, so stops and restarts neither lose nor repeat rows, and late rows
need no cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from retailscope.operators import marketplace as M
from retailscope.sources.tables import OFFERS
from retailscope.streaming.page_views import CHECKPOINT_DIR, _run, read_if_present, read_stream, stored_on_batch_dates

OFFERS_DIR = "offers"
# Raw texts kept beside the parsed values: with the parsed columns they identify a submission.
RAW_KEPT = ("price_pair", "stock_raw", "shipment_raw")

STORED_OFFERS = StructType(
    M.PARSED_SCHEMA.fields
    + [StructField(c, StringType()) for c in RAW_KEPT]
    + [StructField("offered_date", DateType())]
)


def append_new_offers(batch: DataFrame, table: str, period_hours: int = 3) -> None:
    """Append the batch's parsed submissions that the table does not hold yet."""
    spark = batch.sparkSession
    submissions = M.drop_redelivered(batch).where(F.col("price_pair").isNotNull())
    submissions = submissions.withColumn("offered_date", F.to_date("offered_at"))
    stored = read_if_present(spark, table, STORED_OFFERS)
    if stored is not None:
        key = (*M.SUBMISSION_COLUMNS, "offered_date")
        stored = stored_on_batch_dates(stored, submissions, "offered_date", list(M.SUBMISSION_COLUMNS))
        stored = stored.select(*[F.col(c).alias(f"_o_{c}") for c in key])
        cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in key]
        submissions = submissions.join(stored, cond, "left_anti")
    parsed = M.parse_submissions(submissions, period_hours, keep=(*RAW_KEPT, "offered_date"))
    parsed.select(*STORED_OFFERS.fieldNames()).write.mode("append").partitionBy("offered_date").parquet(table)


def ingest_offers(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) the parsing ingestion until the feed is consumed; returns the table path."""
    table = f"{out_dir}/{OFFERS_DIR}"
    stream = read_stream(spark, source_dir, "offers", OFFERS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: append_new_offers(batch, table))
    _run(writer, f"{out_dir}/{CHECKPOINT_DIR}")
    return table


def read_offers_table(spark: SparkSession, table: str) -> DataFrame:
    """The parsed offers appended so far, parsed columns only."""
    return spark.read.schema(STORED_OFFERS).parquet(table).select(*M.PARSED_SCHEMA.fieldNames())
