"""Publishing tables together, merges, surrogate keys, loads and the JDBC round trip."""

import os

import pytest
from pyspark.sql import functions as F
from tickforge.plans import bars, inputs, loads, store
from tickforge.session import fresh_dir


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_bar_load(spark, sf0001):
    out = loads.bar_load(spark, sf0001)
    assert out.count() == bars.clean_bars(spark, sf0001).count()
    per_ticker = out.groupBy("ticker").agg(F.count_distinct("stock_id").alias("n"))
    assert per_ticker.where("n != 1").count() == 0
    assert out.where(F.col("close").isNull()).count() == 0


def test_prices_upsert_then_drift_only_stored_rows(spark, sf0001):
    merged = store.prices_upsert(spark, sf0001)
    stocks = inputs.stocks(spark, sf0001)
    incoming = store.stored_prices(bars.clean_bars(spark, sf0001), stocks)
    drift = store.price_drift(merged, incoming, stocks)
    assert {r.status for r in drift.select("status").distinct().collect()} <= {"stored_only"}


def test_broadcast_only_within_measured_bounds(spark):
    from tickforge.operators.joins import has_at_most
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "id int, s string")
    assert has_at_most(df, 50, 10_000)
    assert not has_at_most(df, 49, 10_000)
    assert not has_at_most(df, 50, 4_000)


def test_incremental_load_recomputes_touched_stocks(spark, sf0001):
    run = fresh_dir(spark, "incremental-exact-test")
    out = loads.apply_delivery(inputs.bar_files(spark, sf0001), inputs.listings(spark, sf0001),
                               inputs.stocks(spark, sf0001), inputs.prices(spark, sf0001),
                               inputs.metrics(spark, sf0001), run)
    parsed = spark.read.parquet(os.path.join(run, "clean_bars"))
    stocks = out["stocks"]
    incoming = store.stored_prices(parsed, stocks)
    prices = out["daily_prices"]
    # Every incoming bar is stored as delivered (rounded).
    assert incoming.join(prices, ["stock_id", "date", "open", "high", "low", "close", "volume"],
                         "left_anti").count() == 0
    # Touched stocks carry metrics recomputed from their updated prices.
    touched = incoming.select("stock_id").distinct()
    check = store.metric_check(prices.join(touched, "stock_id", "left_semi"),
                               out["performance_metrics"].join(touched, "stock_id", "left_semi"))
    assert check.count() == 0
    # Other stocks keep their stored metric rows exactly.
    kept = inputs.metrics(spark, sf0001).join(touched, "stock_id", "left_anti")
    assert kept.exceptAll(out["performance_metrics"]).count() == 0
