"""Input tables of the jobs, read lazily from a folder.

The stored tables come from the folder's latest published version if it is a ``TableStore`` that a
load wrote, and otherwise from its Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators.listings import sector_map
from tickforge.operators.panel import analysis_panel
from tickforge.sources import tables as T
from tickforge.sources.store import TableStore


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.BAR_RECORDS)


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.LISTINGS)


def sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sector_map(listings(spark, tables_dir))


def _stored(spark: SparkSession, folder: str, published: str, table: str) -> DataFrame:
    store = TableStore(spark, folder)
    return store.read(published) if published in store.parts() else T.read_table(spark, folder, table)


def stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "stocks", T.STOCK_STORE)


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "daily_prices", T.PRICE_STORE)


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "performance_metrics", T.METRIC_STORE)


def bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.BAR_FILES)


def panel(spark: SparkSession, tables_dir: str, keep_ids: bool = True) -> DataFrame:
    """The analysis panel over the stored tables (with ``stock_id`` for per-stock grouping)."""
    return analysis_panel(stocks(spark, tables_dir), prices(spark, tables_dir),
                          metrics(spark, tables_dir), keep_ids=keep_ids)
