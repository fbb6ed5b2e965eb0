"""Declared-schema scans of the raw tables, plus the table sinks of the warehouse.

Every scan passes an explicit schema so that Spark never infers types from data,
and so that filters and projections reach the Parquet reader (``PushedFilters``
and a pruned ``ReadSchema`` in the physical plan).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.schemas import TABLES

# Warehouse source names and the raw feed each one is loaded from.
SOURCE_FEEDS = {
    "customers": "customer_feed",
    "products": "product_feed",
    "orders": "order_headers",
    "order_items": "order_lines",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table of ``data_dir`` with its declared schema."""
    declared = schema if schema is not None else TABLES[name]
    return spark.read.schema(declared).parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one of the warehouse's source tables by its source name or feed name."""
    return read_table(spark, data_dir, SOURCE_FEEDS.get(name, name))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> str:
    """Create an empty Parquet table at ``path`` if none is there yet.

    Writing zero rows in append mode creates the folder and its schema footer
    without touching rows that may already exist.
    """
    writer = spark.createDataFrame([], schema).write.mode("append").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table and drop cached file listings so readers see them."""
    writer = df.write.mode("append").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    df.sparkSession.catalog.refreshByPath(path)


def publish_model(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write a model below ``folder`` and let the table ``name`` show it; returns the written rows.

    Every call writes a new folder. The name moves there once it is complete, so readers see the old rows or the new ones.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet")
    return spark.read.schema(df.schema).parquet(path)


def read_log_events(spark: SparkSession, data_dir: str, start=None, end=None,
                    codes: tuple[str, ...] | None = ("Q011", "Q012", "Q007", "Z038")) -> DataFrame:
    """Exported run-log lines with envelope time in [start, end], keeping chosen event codes.

    The time bounds reach the Parquet reader as pushed filters. Codes are
    matched on the parsed ``info.code`` (not anywhere in the text), and
    container-start lines are always kept. ``codes=None`` keeps every line.
    """
    from pyspark.sql import functions as F

    lines = read_table(spark, data_dir, "log_events")
    if start is not None:
        lines = lines.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        lines = lines.filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    if codes is None:
        return lines
    code = F.get_json_object("message", "$.info.code")
    event = F.get_json_object("message", "$.event")
    return lines.filter(F.coalesce(code.isin(*codes), F.lit(False)) | F.coalesce(event == "container_start", F.lit(False)))
