"""Funnel jobs: funnel events and session paths, written once, and the journey reports.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from retailscope.operators import funnel as FN
from retailscope.operators import journeys, visits
from retailscope.operators.checks import check_counts
from retailscope.sources.storage import built_once, new_run_dir, read_written, write_table
from retailscope.sources.tables import PAGE_VIEWS, read_table, table_paths

EVENTS_DIR = "funnel_events"
PATHS_DIR = "session_paths"

EVENTS_SCHEMA = StructType(
    [f for f in PAGE_VIEWS.fields if f.name in FN.EVENT_COLUMNS and f.name != "page"]
    + [StructField("step", StringType()), StructField("event_sequence", IntegerType())]
)
PATHS_SCHEMA = StructType(
    [StructField(k, StringType()) for k in FN.PATH_KEYS] + [StructField("path", StringType())]
)


def write_funnel_tables(views: DataFrame, out_dir: str, deduplicated: bool = False) -> None:
    """Write the funnel events and the session paths of the views.

    The steps are written first and the sessions and paths with very many
    steps are listed in small tables, so numbering shuffles each event once.
    """
    spark = views.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out_dir}/{name}")
        return read_written(spark, f"{out_dir}/{name}", df.schema)

    steps = written(FN.funnel_steps(views, deduplicated=deduplicated), "steps")
    hot_sessions = written(FN.hot_keys(steps, ["session_id"]), "hot_sessions")
    events = written(FN.number_sessions(steps, hot_sessions=hot_sessions).select(*FN.EVENT_COLUMNS), EVENTS_DIR)
    hot_groups = written(FN.hot_keys(events, FN.PATH_KEYS), "hot_paths")
    write_table(FN.session_paths(events, hot_groups=hot_groups), f"{out_dir}/{PATHS_DIR}")


def _built(spark: SparkSession, source_dir: str) -> str:
    sources = table_paths(source_dir, "page_views")
    return built_once(spark, "funnel", sources, lambda out: write_funnel_tables(read_table(spark, source_dir, "page_views"), out))


def read_funnel_events(spark: SparkSession, tables: str) -> DataFrame:
    """The funnel events that :func:`write_funnel_tables` wrote to the folder ``tables``."""
    return read_written(spark, f"{tables}/{EVENTS_DIR}", EVENTS_SCHEMA).select(*FN.EVENT_COLUMNS)


def read_session_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The session paths that :func:`write_funnel_tables` wrote to the folder ``tables``."""
    return read_written(spark, f"{tables}/{PATHS_DIR}", PATHS_SCHEMA)


def funnel_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views reduced to funnel steps and numbered in time order within each session."""
    return read_funnel_events(spark, _built(spark, source_dir))


def session_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """One path of funnel steps per session, visitor, member and channel."""
    return read_session_paths(spark, _built(spark, source_dir))


def classify_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each session path with its named entry journey, or OTHER."""
    return FN.classify_paths(session_paths(spark, source_dir))


def funnel_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the funnel tables and return each named journey's share."""
    return FN.funnel_distribution(FN.classify_paths(session_paths(spark, source_dir)))


def journey_distribution_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey shares printed as percent text, as a dashboard shows them."""
    return FN.funnel_distribution_text(funnel_build(spark, source_dir))


def journey_distribution_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey shares computed separately for each app channel."""
    return FN.funnel_distribution(FN.classify_paths(session_paths(spark, source_dir)), by=("channel",))


def funnel_step_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of onboarded sessions reaching each funnel step afterwards, per channel."""
    return FN.step_conversion(funnel_events(spark, source_dir))


def page_view_quality_checks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the page-view defects the funnel guards against; quarantine the rows behind them."""
    target = out_dir or new_run_dir(spark, "page_view_quality_checks")
    write_table(FN.page_view_quarantine(read_table(spark, source_dir, "page_views")), target, partition_by=("check",))
    return check_counts(spark.read.parquet(target), FN.PAGE_VIEW_CHECKS)


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where visitors go next from each app page, or whether their session ends there."""
    return FN.page_transitions(read_table(spark, source_dir, "page_views"))


def journey_step_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many sessions would no longer reach the home page if each page before it lost its visitors."""
    return journeys.step_effect(read_table(spark, source_dir, "page_views"))


def rebuilt_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views with the session ids they lost, from the visitor's other views less than half an hour apart."""
    return visits.rebuild_sessions(read_table(spark, source_dir, "page_views"))
