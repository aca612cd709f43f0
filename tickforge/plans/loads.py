"""Loads: a full refresh from bar records, and an incremental load of a YAML delivery.

Both publish ``stocks``, ``daily_prices`` and ``performance_metrics`` together through a
``TableStore``: a stop before the commit leaves the previous version in place, and running the
job again writes the same tables.  Rejected records go to a ``quarantine`` table of the same
version.  Intermediate results that several outputs share are written once to the run's folder
and read back, which both avoids recomputing them and cuts their lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import validation as V
from tickforge.operators.calendar import calendar_table
from tickforge.operators.joins import sized_broadcast
from tickforge.operators.listings import sector_map
from tickforge.operators.panel import ticker_report
from tickforge.operators.upsert import dense_index, upsert
from tickforge.plans import inputs
from tickforge.plans.bars import metrics_of
from tickforge.plans.store import (PRICE_KEYS, metrics_from_prices, new_stocks, stored_metrics,
                                   stored_prices)
from tickforge.session import fresh_dir
from tickforge.sources import yaml_bars as Y
from tickforge.sources.csv_io import export_csv, read_listing_csv
from tickforge.sources.store import TableStore

LOADED_COLUMNS = ("stock_id", "ticker", "date", "open", "high", "low", "close", "volume",
                  "daily_return", "volatility", "cumulative_return")
QUARANTINE_COLUMNS = ("source_file", "record_index", "rule", "ticker", "date", "open", "high",
                      "low", "close", "volume")


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fact_layout(df: DataFrame) -> DataFrame:
    """Cluster a fact table by stock and sort it by date, so that Parquet min/max statistics
    skip files for a stock or a date range."""
    return df.repartition("stock_id").sortWithinPartitions("stock_id", "date")


def quarantine(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each rejected raw record with the rule it breaks (one row per rule)."""
    return V.quarantine_rows(records, sectors).select(*QUARANTINE_COLUMNS)


def loaded_view(stocks: DataFrame, prices: DataFrame, metrics: DataFrame,
                how: str = "inner") -> DataFrame:
    """Prices with their stock's ticker and metrics (stock_id, ticker, date, OHLCV, metrics)."""
    ids = stocks.select(F.col("id").alias("stock_id"), "ticker")
    return (prices.join(metrics, PRICE_KEYS, how).join(sized_broadcast(ids), "stock_id")
            .select(*LOADED_COLUMNS))


def full_refresh(records: DataFrame, listings: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """The tables of a full load from raw records and the listing.

    Stock ids number the tickers from 1 in ticker order.
    """
    sectors = sector_map(listings)
    clean = _stage(V.clean_bars(records, sectors), os.path.join(run_dir, "clean_bars"))
    names = clean.groupBy("ticker").agg(F.first("company").alias("name"), F.first("sector").alias("sector"))
    # dense_index materialises its result, so the ids are fixed before both facts use them.
    stocks = dense_index(names, "ticker", start=1, name="id").select("id", "ticker", "name", "sector")
    return {
        "stocks": stocks,
        "daily_prices": _fact_layout(stored_prices(clean, stocks)),
        "performance_metrics": _fact_layout(stored_metrics(metrics_of(clean), stocks)),
        "quarantine": quarantine(records, sectors),
        "calendar_table": calendar_table(clean),
    }


def publish_load(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str,
                 export_dir: str | None, exported: tuple[str, ...]) -> tuple[TableStore, int]:
    """Commit the load's tables as one version, then export the requested ones as CSV."""
    store = TableStore(spark, store_dir)
    stored = {k: v for k, v in tables.items() if k != "calendar_table"}
    version = store.publish(stored)
    if export_dir:
        for name in exported:
            source = tables[name] if name == "calendar_table" else store.read(name, version)
            export_csv(source, os.path.join(export_dir, name))
    return store, version


def bar_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
             export_dir: str | None = None) -> DataFrame:
    """Full refresh from ``bar_records`` and ``listings``; returns the loaded rows.

    Writes the store (a new committed version), the quarantine, and CSV exports of stocks,
    daily_prices, performance_metrics and the calendar table.  Exports go to a new sub-folder of
    ``export_dir`` named after the run, so a rerun never replaces an earlier export.
    """
    return _first_load(spark, inputs.records(spark, tables_dir), inputs.listings(spark, tables_dir),
                       fresh_dir(spark, "bar-load"), store_dir, export_dir)


def _first_load(spark: SparkSession, records: DataFrame, listings: DataFrame, run_dir: str, store_dir: str | None,
                export_dir: str | None, reports: DataFrame | None = None) -> DataFrame:
    store_dir = store_dir or os.path.join(run_dir, "store")
    export_dir = (os.path.join(export_dir, os.path.basename(run_dir)) if export_dir
                  else os.path.join(run_dir, "exports"))
    tables = full_refresh(records, listings, os.path.join(run_dir, "staging"))
    if reports is not None:
        tables["ingest_report"] = reports
    store, version = publish_load(spark, tables, store_dir, export_dir,
                                  ("stocks", "daily_prices", "performance_metrics", "calendar_table"))
    return loaded_view(store.read("stocks", version), store.read("daily_prices", version),
                       store.read("performance_metrics", version))


def folder_load(spark: SparkSession, bars_dir: str, listing_csv: str, store_dir: str | None = None,
                export_dir: str | None = None) -> DataFrame:
    """Full refresh from a folder of YAML bar files, at any depth, and a sector listing CSV.

    Does what ``bar_load`` does, and adds each file's load report to the store (``ingest_report``).
    A file that cannot be read as bars is reported and does not stop the load.
    """
    run_dir = fresh_dir(spark, "folder-load")
    parsed = _stage(Y.parse_delivery(Y.read_delivery(spark, bars_dir)), os.path.join(run_dir, "parsed"))
    return _first_load(spark, Y.records_of(parsed, with_modified=True), read_listing_csv(spark, listing_csv),
                       run_dir, store_dir, export_dir, Y.reports_of(parsed))


def apply_delivery(files: DataFrame, listings: DataFrame, stocks: DataFrame, prices: DataFrame,
                   metrics: DataFrame, run_dir: str) -> dict[str, DataFrame]:
    """The store's next tables after a YAML delivery.

    New tickers are added (stored rows win), each clean record replaces or adds its price row,
    and every stock with an incoming row gets its metrics recomputed over its whole updated
    price history; other stocks keep their stored metrics.
    """
    parsed = _stage(Y.parse_delivery(files), os.path.join(run_dir, "parsed"))
    records = Y.records_of(parsed, with_modified=True)
    sectors = sector_map(listings)
    clean = _stage(V.clean_bars(records, sectors), os.path.join(run_dir, "clean_bars"))
    stocks_next = _stage(new_stocks(stocks, clean), os.path.join(run_dir, "stocks"))
    incoming = stored_prices(clean, stocks_next)
    prices_next = _stage(upsert(prices, incoming, PRICE_KEYS), os.path.join(run_dir, "daily_prices"))
    touched = incoming.select("stock_id").distinct()
    recomputed = metrics_from_prices(prices_next.join(touched, "stock_id", "left_semi"))
    kept = metrics.join(touched, "stock_id", "left_anti")
    metrics_next = kept.unionByName(recomputed.select(*metrics.columns))
    return {
        "stocks": stocks_next,
        "daily_prices": _fact_layout(prices_next),
        "performance_metrics": _fact_layout(metrics_next),
        "quarantine": quarantine(records, sectors),
        "ingest_report": Y.reports_of(parsed),
    }


def incremental_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the delivery in ``bar_files`` to the stored tables.

    These are the latest version of ``store_dir`` if a load has published one there, and otherwise
    the stored tables of ``tables_dir``.  Publishes the updated tables as one version of the store
    and returns every row of the updated daily_prices with its ticker and metrics (NULL where a
    row has none).
    """
    run_dir = fresh_dir(spark, "incremental-load")
    base = store_dir if store_dir and "stocks" in TableStore(spark, store_dir).parts() else tables_dir
    store_dir = store_dir or os.path.join(run_dir, "store")
    tables = apply_delivery(inputs.bar_files(spark, tables_dir), inputs.listings(spark, tables_dir),
                            inputs.stocks(spark, base), inputs.prices(spark, base),
                            inputs.metrics(spark, base), os.path.join(run_dir, "staging"))
    store = TableStore(spark, store_dir)
    version = store.publish(tables)
    return loaded_view(store.read("stocks", version), store.read("daily_prices", version),
                       store.read("performance_metrics", version), how="left")


def delivery_to_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the history into a store, apply the next delivery to that store, and report every
    ticker from it: sector, latest date and close, volatility and total return."""
    store_dir = store_dir or os.path.join(fresh_dir(spark, "delivery-report"), "store")
    bar_load(spark, tables_dir, store_dir)
    incremental_load(spark, tables_dir, store_dir)
    return ticker_report(inputs.panel(spark, store_dir))
