"""Versions of a table whose parts are rewritten one by one.

The rows lie in folders named after the run that wrote them. A version is a
small table that lists which run holds each part and which state of the sources
it was made from. Readers take the latest finished version, so they never see
half a refresh, and unchanged parts keep their files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from retailscope.sources.storage import folder_names, write_table

_VERSION = "kind string, name string, stamp string"


def latest_version(spark: SparkSession, folder: str) -> tuple[int, dict[str, str], dict[str, str]]:
    """Number of the latest version, the run of each part, and the stamp of each source; 0 if there is none."""
    finished = [name for name in folder_names(spark, f"{folder}/versions") if "_SUCCESS" in folder_names(spark, f"{folder}/versions/{name}")]
    if not finished:
        return 0, {}, {}
    rows = spark.read.schema(_VERSION).parquet(f"{folder}/versions/{max(finished)}").collect()
    parts, sources = ({row["name"]: row["stamp"] for row in rows if row["kind"] == kind} for kind in ("part", "file"))
    return int(max(finished)), parts, sources


def write_version(spark: SparkSession, folder: str, number: int, parts: dict[str, str], sources: dict[str, str]) -> None:
    """Make these parts the version that readers take from now on."""
    rows = [("part", part, run) for part, run in parts.items()] + [("file", source, stamp) for source, stamp in sources.items()]
    write_table(spark.createDataFrame(rows, _VERSION).coalesce(1), f"{folder}/versions/{number:08d}")
