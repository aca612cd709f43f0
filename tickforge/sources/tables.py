"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables a folder of inputs holds, one Parquet file or folder each.
BAR_RECORDS = "bar_records"
BAR_FILES = "bar_files"
LISTINGS = "listings"
STOCK_STORE = "stock_store"
PRICE_STORE = "price_store"
METRIC_STORE = "metric_store"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table.  Projection and filters of later operators reach this scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Stack record sources by column name; a column missing from a source becomes NULL and
    duplicates stay (UNION ALL)."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result
