"""A sales fact that is kept up to date: a refresh writes only the years whose rows change.

The fact lies in one folder. Every refresh writes the changed years to a new
folder ``rows/run=<id>`` and then a new version: a small table that lists which
folder holds each year and which source files the fact was made from. Readers
take the latest version, so they never see half a refresh, and the files of
other years stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailscope.operators.sales import FACT_SCHEMA, LINE_COLUMNS, clean_lines, invalid_lines, repair_regions, sales_fact
from retailscope.sources.storage import data_files, folder_names, write_table
from retailscope.sources.tables import ORDER_LINES, SALES_TABLES, SCHEMAS, read_sales_inputs, table_path
from retailscope.sources.versions import latest_version, write_version

#: The lookup tables and the column of the fact that finds their rows.
LOOKUPS = {"order_customers": "order_id", "brands": "sku", "merchants": "merchant_id", "item_categories": "item_category_id"}


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of the fact in ``folder``."""
    _, parts, _ = latest_version(spark, folder)
    if not parts:
        return spark.createDataFrame([], FACT_SCHEMA)
    paths = [f"{folder}/rows/run={run}/{part}" for part, run in parts.items()]
    return spark.read.schema(FACT_SCHEMA).option("basePath", f"{folder}/rows").parquet(*paths).select(*FACT_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that could not enter the fact, with the reason."""
    schema = StructType([*ORDER_LINES, StructField("reason", StringType())])
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/quarantine")


def _changed_years(spark: SparkSession, fact: DataFrame, added: dict[str, list[str]], old: dict[str, list[str]]) -> set[int]:
    """Years with rows that come or change because of the added source files."""

    def read(table: str, files: dict[str, list[str]]) -> DataFrame:
        rows = spark.read.schema(SCHEMAS[table]).parquet(*files[table]) if files[table] else spark.createDataFrame([], SCHEMAS[table])
        return repair_regions(rows) if table == "order_customers" else rows

    found = [clean_lines(read("order_lines", added)).subtract(fact.select(*LINE_COLUMNS)).select(F.year("updated_at").alias("year"))]
    for table, key in LOOKUPS.items():
        if added[table]:
            keys = read(table, added).subtract(read(table, old)).select(key).distinct()
            found.append(fact.join(keys, key, "left_semi").select("year"))
    return {row["year"] for rows in found for row in rows.distinct().collect()}


def refresh_fact(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Bring the fact in ``folder`` up to date with the raw tables and return it; the first call builds it.

    Files added to the tables may hold rows of any time. An added lookup row
    also changes old lines. If source files were changed or removed, all years are
    written anew. Without new files nothing is written. Invalid lines of the
    added files go to the quarantine.
    """
    number, parts, before = latest_version(spark, folder)
    now = {table: data_files(spark, table_path(source_dir, table)) for table in SALES_TABLES}
    files = {path: stamp for found in now.values() for path, stamp in found.items()}
    if number and files == before:
        return read_fact(spark, folder)
    grown = number and before.items() <= files.items()
    added = {table: [path for path in found if not (grown and path in before)] for table, found in now.items()}
    old = {table: [path for path in found if grown and path in before] for table, found in now.items()}
    inputs = read_sales_inputs(spark, source_dir)
    inputs["order_customers"] = repair_regions(inputs["order_customers"])
    run, years = uuid.uuid4().hex, None
    if grown:
        years = _changed_years(spark, read_fact(spark, folder), added, old)
        lines = inputs["order_lines"].where(F.year("updated_at").isin(*years))
        if years:  # a range of times is also pushed to the scan
            lines = lines.where((F.col("updated_at") >= f"{min(years):04d}-01-01") & (F.col("updated_at") < f"{max(years) + 1:04d}-01-01"))
        inputs["order_lines"] = lines
    if years is None or years:
        write_table(sales_fact(**inputs), f"{folder}/rows/run={run}", partition_by=("year",), compression="zstd")
        written = {part: run for part in folder_names(spark, f"{folder}/rows/run={run}") if part.startswith("year=")}
        parts = (parts if grown else {}) | written
    if added["order_lines"]:
        lines = spark.read.schema(ORDER_LINES).parquet(*added["order_lines"])
        write_table(invalid_lines(lines), f"{folder}/quarantine/{run}")
    write_version(spark, folder, number + 1, parts, files)
    return read_fact(spark, folder)
