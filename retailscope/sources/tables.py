"""Declared schemas and readers for the seven raw tables.

Every table is read with an explicit schema so that a file with extra columns
still loads, a missing column fails early, and no job depends on schema
inference. All columns are nullable: the raw feeds enforce no keys.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("order_id", StringType()),
    ("category", StringType()),
    ("sku", StringType()),
    ("item_category_id", StringType()),
    ("merchant_id", StringType()),
    ("updated_at", TimestampNTZType()),
    ("sales_raw", StringType()),
    ("pieces", LongType()),
    ("return_raw", StringType()),
    ("cancel_raw", StringType()),
)

ORDER_CUSTOMERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("region", StringType()),
)

BRANDS = _schema(("sku", StringType()), ("brand", StringType()))

MERCHANTS = _schema(("merchant_id", StringType()), ("merchant_name", StringType()))

ITEM_CATEGORIES = _schema(
    ("item_category_id", StringType()),
    ("item_category_name", StringType()),
)

PAGE_VIEWS = _schema(
    ("event_id", LongType()),
    ("anonymous_id", StringType()),
    ("session_id", StringType()),
    ("member_id", StringType()),
    ("channel", StringType()),
    ("page", StringType()),
    ("event_time", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
)

OFFERS = _schema(
    ("merchant_name", StringType()),
    ("sku", StringType()),
    ("brand", StringType()),
    ("category_path", StringType()),
    ("price_pair", StringType()),
    ("stock_raw", StringType()),
    ("shipment_raw", StringType()),
    ("offered_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "order_lines": ORDER_LINES,
    "order_customers": ORDER_CUSTOMERS,
    "brands": BRANDS,
    "merchants": MERCHANTS,
    "item_categories": ITEM_CATEGORIES,
    "page_views": PAGE_VIEWS,
    "offers": OFFERS,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of raw tables.

    A table is either ``<name>.parquet`` (a file or a folder of part files)
    or a plain ``<name>`` folder.
    """
    base = source_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate) or not os.path.exists(f"{base}/{name}"):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema, columns in schema order."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(source_dir, name))
    return df.select(*schema.fieldNames())


SALES_TABLES = ("order_lines", "order_customers", "brands", "merchants", "item_categories")


def table_paths(source_dir: str, *names: str) -> list[str]:
    """Locations of several tables in a folder of raw tables."""
    return [table_path(source_dir, name) for name in names]


def read_sales_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five order-system tables the sales fact is built from."""
    return {name: read_table(spark, source_dir, name) for name in SALES_TABLES}
