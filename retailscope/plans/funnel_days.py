"""Funnel events and session paths kept day by day: a late page view rewrites only its own day.

Each day holds its funnel events numbered within the session and day, the number
of events of each session, and the piece that the day adds to each path. A
session that goes on past midnight is put together when the tables are read:
its numbers go up by its events of earlier days, and its pieces are joined in
order.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from retailscope.operators import funnel as FN
from retailscope.operators.joins import broadcast_if_small
from retailscope.plans.funnel_jobs import EVENTS_SCHEMA, PATHS_SCHEMA
from retailscope.sources.storage import data_files, folder_names, new_run_dir, passing_tables, read_written, write_table
from retailscope.sources.versions import latest_version, write_version
from retailscope.streaming.page_views import STORED_VIEWS

DAY = StructField("event_date", DateType())
SCHEMAS = {
    "events": StructType([*EVENTS_SCHEMA, DAY]),
    "counts": StructType([StructField("session_id", StringType()), StructField("events", IntegerType()), DAY]),
    "paths": StructType([*PATHS_SCHEMA, DAY]),
}


def _write_days(views: DataFrame, out: str) -> None:
    """Write the three tables of the views' days, partitioned by day."""
    spark = views.sparkSession

    def passing(df: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(spark, f"funnel_days_{name}")
        write_table(df, path)
        return read_written(spark, path, df.schema)

    def by_day(df: DataFrame, name: str) -> DataFrame:
        # few files a day, and several tasks for a large one
        write_table(df.select(*SCHEMAS[name].names).hint("rebalance", "event_date"), f"{out}/{name}", ("event_date",))
        return spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}")

    with passing_tables(spark):
        steps = passing(FN.funnel_steps(views, deduplicated=True).withColumn("event_date", F.to_date("event_time")), "steps")
        session, group = ["session_id", "event_date"], [*FN.PATH_KEYS, "event_date"]
        hot_sessions = passing(FN.hot_keys(steps, session), "hot_sessions")
        events = by_day(FN.number_sessions(steps, hot_sessions=hot_sessions, keys=session), "events")
        by_day(events.groupBy(*session).agg(F.max("event_sequence").alias("events")), "counts")
        hot_groups = passing(FN.hot_keys(events, group), "hot_groups")
        by_day(FN.session_paths(events, hot_groups=hot_groups, keys=group), "paths")


def refresh_days(spark: SparkSession, views: str, folder: str) -> list[str]:
    """Bring the tables in ``folder`` up to date with the deduplicated ``views``, stored by day; returns the days it wrote.

    A day is written anew when its stored views have other files than at the
    last refresh. All changed days are written together.
    """
    number, parts, before = latest_version(spark, folder)
    files: dict[str, list[tuple[str, str]]] = {}
    for path, stamp in data_files(spark, views).items():
        files.setdefault(path.split("/")[-2], []).append((path, stamp))
    now = {day: hashlib.sha256(repr(sorted(found)).encode()).hexdigest() for day, found in files.items()}
    changed = sorted(day for day, stamp in now.items() if before.get(day) != stamp)
    if changed or now.keys() != before.keys():
        run = uuid.uuid4().hex
        stored = spark.read.schema(STORED_VIEWS).parquet(views)
        dates = [day.partition("=")[2] for day in changed]
        _write_days(stored.where(F.col("event_date").cast("string").isin(dates)), f"{folder}/{run}")
        # a day without any funnel step has no files
        written = {day: run for day in folder_names(spark, f"{folder}/{run}/events") if day in now}
        kept = {day: of for day, of in parts.items() if day in now and day not in changed}
        write_version(spark, folder, number + 1, kept | written, now)
    return changed


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _, parts, _ = latest_version(spark, folder)
    if not parts:
        return spark.createDataFrame([], SCHEMAS[name])
    paths = [f"{folder}/{run}/{name}/{day}" for day, run in parts.items()]
    rows = StructType([field for field in SCHEMAS[name] if field != DAY])
    # the days lie in the folders of several runs, so each file tells its day by its path
    day = F.regexp_extract(F.col("_metadata.file_path"), "event_date=([0-9-]+)/[^/]*$", 1).cast("date")
    return spark.read.schema(rows).option("recursiveFileLookup", "true").parquet(*paths).withColumn("event_date", day)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The funnel events, numbered through each session."""
    earlier = Window.partitionBy("session_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    counts = _read(spark, folder, "counts").withColumn("before", F.sum("events").over(earlier)).where("before > 0")
    counts = counts.select(F.col("session_id").alias("of_session"), F.col("event_date").alias("of_date"), "before")
    same = [F.col("session_id").eqNullSafe(F.col("of_session")), F.col("event_date") == F.col("of_date")]
    events = _read(spark, folder, "events").join(broadcast_if_small(counts), same, "left")
    sequence = (F.col("event_sequence") + F.coalesce("before", F.lit(0))).cast("int")
    return events.withColumn("event_sequence", sequence).select(*FN.EVENT_COLUMNS)


def read_paths(spark: SparkSession, folder: str) -> DataFrame:
    """One path of funnel steps per session, visitor, member and channel."""
    joined = F.expr(f"listagg(path, '{FN.PATH_SEPARATOR}') WITHIN GROUP (ORDER BY event_date)")
    return _read(spark, folder, "paths").groupBy(*FN.PATH_KEYS).agg(joined.alias("path"))
