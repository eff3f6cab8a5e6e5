"""Experiment jobs: arm assignment, per-arm readout, significance and decision.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from retailscope.operators import experiments as X
from retailscope.sources.storage import new_run_dir, read_written, write_table
from retailscope.sources.tables import read_table

READOUT_SCHEMA = StructType([
    StructField("arm", StringType()),
    StructField("total_users", LongType()),
    StructField("completed_users", LongType()),
    StructField("completion_pct", DoubleType()),
])


def assign_arms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable experiment arm of every visitor from the FarmHash fingerprint of its id."""
    return X.assign_arms(read_table(spark, source_dir, "page_views"))


def ab_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goal completion per experiment arm among visitors exposed to onboarding."""
    return X.ab_completion(read_table(spark, source_dir, "page_views"))


def ab_test_readout(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-arm readout, then test the difference between the arms on it."""
    target = out_dir or new_run_dir(spark, "ab_test_readout")
    write_table(X.ab_completion(read_table(spark, source_dir, "page_views")), f"{target}/readout")
    readout = read_written(spark, f"{target}/readout", READOUT_SCHEMA)
    return X.ab_significance(readout)


def ab_test_readout_by_channel(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-channel, per-arm readout, then test the difference between the arms in each channel."""
    target = out_dir or new_run_dir(spark, "ab_test_readout_by_channel")
    by = ("channel",)
    write_table(X.ab_completion(read_table(spark, source_dir, "page_views"), by=by), f"{target}/readout")
    schema = StructType([StructField("channel", StringType()), *READOUT_SCHEMA.fields])
    readout = read_written(spark, f"{target}/readout", schema)
    return X.ab_significance(readout, by=by).orderBy(F.col("channel").asc_nulls_last())


def experiment_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ship, reject or keep testing the onboarding variant, from the significance test."""
    return X.experiment_decision(ab_test_readout(spark, source_dir))


def experiment_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The range in which the experiment's true effect on completion plausibly lies."""
    return X.completion_interval(X.ab_completion(read_table(spark, source_dir, "page_views")))
