"""Streaming jobs: run an ingestion stream over a folder of raw tables until it is consumed.

Each job starts, or resumes from its checkpoint, a Structured Streaming query
with an available-now trigger, waits until the feed is consumed, and returns
the table it maintains. Without ``out_dir`` the job keeps one folder per
source under the shared folder, so a later run, also in a new process,
processes only new files. The funnel events and session paths are kept by day:
a late view rewrites its own day and renumbers its session when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import visits
from retailscope.operators.marketplace import offers_as_doubles
from retailscope.plans import funnel_days
from retailscope.sources.storage import stream_dir
from retailscope.streaming import offers as OS
from retailscope.streaming import page_views as PS


def page_views_dedup_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each page view once (its first-arrived copy), from the page-view stream."""
    target = out_dir or stream_dir(spark, "page_views_dedup_stream", source_dir)
    return PS.read_views_table(spark, PS.ingest_page_views(spark, source_dir, target))


def _funnel_days(spark: SparkSession, source_dir: str, out_dir: str | None) -> str:
    """Folder of the funnel tables over every view ingested so far; both funnel streams share it."""
    target = out_dir or stream_dir(spark, "funnel_stream", source_dir)
    funnel_days.refresh_days(spark, PS.ingest_page_views(spark, source_dir, target), f"{target}/days")
    return f"{target}/days"


def funnel_events_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The funnel events table as maintained from the page-view stream."""
    return funnel_days.read_events(spark, _funnel_days(spark, source_dir, out_dir))


def session_paths_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The session paths table as maintained from the page-view stream."""
    return funnel_days.read_paths(spark, _funnel_days(spark, source_dir, out_dir))


def rebuilt_sessions_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page views with the session ids they lost, from the page-view stream; late views can still give others their id."""
    target = out_dir or stream_dir(spark, "rebuilt_sessions_stream", source_dir)
    return visits.rebuild_sessions(PS.read_arrived_views(spark, PS.collect_arrived_views(spark, source_dir, target)))


def offers_parse_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed offers, each submission once, from the marketplace feed stream."""
    target = out_dir or stream_dir(spark, "offers_parse_stream", source_dir)
    return offers_as_doubles(OS.read_offers_table(spark, OS.ingest_offers(spark, source_dir, target)))
