"""Jobs that merge new bars into the stored tables, or check the stored tables.

The store holds ``stock_store`` (id, ticker, name, sector), ``price_store`` (stock_id, date,
OHLC as DECIMAL(10,2), volume) and ``metric_store`` (stock_id, date, daily_return, volatility,
cumulative_return as DECIMAL(10,4), fractions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.numeric import to_metric, to_price
from tickforge.operators import indicators as I
from tickforge.operators.joins import sized_broadcast
from tickforge.operators.upsert import insert_ignore, upsert
from tickforge.plans import inputs
from tickforge.plans.bars import clean_bars, metrics_of
from tickforge.session import fresh_dir
from tickforge.sources.store import TableStore

PRICE_KEYS = ["stock_id", "date"]
PRICE_VALUES = ("open", "high", "low", "close")
METRIC_VALUES = ("daily_return", "volatility", "cumulative_return")


def stored_prices(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Clean bars of stored tickers (exact match) as price rows, rounded for storage."""
    ids = sized_broadcast(stocks.select(F.col("id").alias("stock_id"), "ticker"))
    return bars.join(ids, "ticker").select(
        "stock_id", "date", *[to_price(F.col(c)).alias(c) for c in PRICE_VALUES], "volume")


def stored_metrics(metrics: DataFrame, stocks: DataFrame) -> DataFrame:
    """bar_metrics rows of stored tickers, rounded to DECIMAL(10,4) (NULL when out of range)."""
    ids = sized_broadcast(stocks.select(F.col("id").alias("stock_id"), "ticker"))
    return metrics.join(ids, "ticker").select(
        "stock_id", "date", *[to_metric(F.col(c)).alias(c) for c in METRIC_VALUES])


def new_stocks(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """The stock dimension with the tickers of ``bars`` added (existing rows win)."""
    candidates = (bars.groupBy("ticker")
                  .agg(F.first("company").alias("name"), F.first("sector").alias("sector")))
    return insert_ignore(stocks.select("id", "ticker", "name", "sector"), candidates)


def _publish_one(spark: SparkSession, name: str, df: DataFrame, store_dir: str | None) -> DataFrame:
    """Commit ``df`` as table ``name`` of a store, whose other tables stay, and return it as stored."""
    store = TableStore(spark, store_dir or fresh_dir(spark, f"{name}-store"))
    version = store.publish({name: df}, carry=True)
    return store.read(name, version)


def stocks_insert_ignore(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored stocks plus the new tickers of clean bars, committed as the ``stocks`` table."""
    stocks = new_stocks(inputs.stocks(spark, tables_dir), clean_bars(spark, tables_dir))
    return _publish_one(spark, "stocks", stocks, store_dir)


def prices_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean bars upserted into stored prices, committed as the ``daily_prices`` table."""
    incoming = stored_prices(clean_bars(spark, tables_dir), inputs.stocks(spark, tables_dir))
    merged = upsert(inputs.prices(spark, tables_dir), incoming, PRICE_KEYS)
    return _publish_one(spark, "daily_prices", merged, store_dir)


def metrics_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fresh bar metrics upserted into stored metrics, committed as ``performance_metrics``."""
    incoming = stored_metrics(metrics_of(clean_bars(spark, tables_dir)), inputs.stocks(spark, tables_dir))
    merged = upsert(inputs.metrics(spark, tables_dir), incoming, PRICE_KEYS)
    return _publish_one(spark, "performance_metrics", merged, store_dir)


def price_drift(stored: DataFrame, incoming: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per (stock_id, date): 'new', 'stored_only' or 'changed' (equal rows are absent)."""
    known = sized_broadcast(stocks.select(F.col("id").alias("stock_id")))
    s = stored.join(known, "stock_id", "left_semi").select(
        *PRICE_KEYS, F.struct(*PRICE_VALUES, "volume").alias("s"))
    i = incoming.select(*PRICE_KEYS, F.struct(*PRICE_VALUES, "volume").alias("i"))
    both = s.join(i, PRICE_KEYS, "full_outer")
    status = (F.when(F.col("s").isNull(), "new").when(F.col("i").isNull(), "stored_only")
              .when(F.col("s") != F.col("i"), "changed"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*PRICE_KEYS, "status", F.col("s.close").alias("stored_close"),
                    F.col("i.close").alias("incoming_close")))


def price_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    stocks = inputs.stocks(spark, tables_dir)
    incoming = stored_prices(clean_bars(spark, tables_dir), stocks)
    return price_drift(inputs.prices(spark, tables_dir), incoming, stocks)


def integrity(stocks: DataFrame, prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rows of the two fact tables that break a key or reference rule.

    unknown_stock: the stock_id is no stock id; missing_metrics / missing_price: the key has no
    partner in the other fact; duplicate_key: the key occurs twice in its table.
    """
    known = sized_broadcast(stocks.select(F.col("id").alias("stock_id"), F.lit(True).alias("known")).distinct())

    def keys(facts: DataFrame, price: int) -> DataFrame:
        return facts.select(*PRICE_KEYS, F.lit(price).alias("price"), F.lit(1 - price).alias("metric"))

    # Each fact is read once: a key's rows are counted per table, and the rules follow from the counts.
    counts = (keys(prices, 1).unionAll(keys(metrics, 0)).groupBy(*PRICE_KEYS)
              .agg(F.sum("price").alias("price"), F.sum("metric").alias("metric")).join(known, "stock_id", "left"))
    unknown = F.col("known").isNull()
    broken = [
        F.when(rule, F.struct(F.lit(f"{table}_store").alias("source_table"), F.lit(name).alias("rule")))
        for table, other, missing in (("price", "metric", "missing_metrics"), ("metric", "price", "missing_price"))
        for name, rule in (("unknown_stock", (F.col(table) > 0) & unknown), ("duplicate_key", F.col(table) > 1),
                           (missing, (F.col(table) > 0) & (F.col(other) == 0)))]
    return (counts.select(*PRICE_KEYS, F.explode(F.array_compact(F.array(*broken))).alias("b"))
            .select("b.source_table", *PRICE_KEYS, "b.rule"))


def store_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity(inputs.stocks(spark, tables_dir), inputs.prices(spark, tables_dir),
                     inputs.metrics(spark, tables_dir))


def metrics_from_prices(prices: DataFrame) -> DataFrame:
    """Metrics per stock_id recomputed from stored prices, rounded for storage."""
    bars = prices.select("stock_id", "date", F.col("close").cast("double").alias("close"))
    m = I.bar_metrics(bars, key="stock_id", ma_windows=())
    return m.select("stock_id", "date", *[to_metric(F.col(c)).alias(c) for c in METRIC_VALUES])


def metric_check(prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """(stock_id, date) rows whose stored metrics are 'missing', 'extra' or 'differs'."""
    expected = metrics_from_prices(prices).select(
        *PRICE_KEYS, F.struct(*METRIC_VALUES).alias("e"))
    stored = metrics.select(*PRICE_KEYS, F.struct(*METRIC_VALUES).alias("s"))
    both = expected.join(stored, PRICE_KEYS, "full_outer")
    status = (F.when(F.col("s").isNull(), "missing").when(F.col("e").isNull(), "extra")
              .when(~F.col("e").eqNullSafe(F.col("s")), "differs"))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *PRICE_KEYS, "status")


def metric_store_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_check(inputs.prices(spark, tables_dir), inputs.metrics(spark, tables_dir))


# DuckDB statements stating what the jobs above return, over the input tables as views.
def _price_cast(col: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(10,2))"


def _metric_cast(col: str) -> str:
    return f"TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(10,4))"


def _incoming_prices() -> str:
    from tickforge.plans.bars import CLEAN_BARS_CTE
    return "WITH " + CLEAN_BARS_CTE + f""",
incoming AS (
  SELECT s.id AS stock_id, c.date, {_price_cast('c.open')} AS open, {_price_cast('c.high')} AS high,
         {_price_cast('c.low')} AS low, {_price_cast('c.close')} AS close, c.volume
  FROM clean_bars c JOIN stock_store s ON c.ticker = s.ticker
)"""


def _incoming_metrics() -> str:
    from tickforge.plans.bars import BAR_METRICS_CTE
    return "WITH " + BAR_METRICS_CTE + f""",
incoming AS (
  SELECT s.id AS stock_id, b.date, {_metric_cast('b.daily_return')} AS daily_return,
         {_metric_cast('b.volatility')} AS volatility,
         {_metric_cast('b.cumulative_return')} AS cumulative_return
  FROM bar_metrics b JOIN stock_store s ON b.ticker = s.ticker
)"""


_EXPECTED_METRICS = """
expected_prev AS (
  SELECT stock_id, date, CAST(close AS DOUBLE) AS close,
         lag(CAST(close AS DOUBLE)) OVER (PARTITION BY stock_id ORDER BY date) AS prev_close
  FROM price_store),
expected_ret AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS r FROM expected_prev),
expected AS (
  SELECT stock_id, date, TRY_CAST(CAST(r AS VARCHAR) AS DECIMAL(10,4)) AS daily_return,
         TRY_CAST(CAST(stddev_samp(r) OVER (PARTITION BY stock_id) AS VARCHAR) AS DECIMAL(10,4)) AS volatility,
         TRY_CAST(CAST(CASE WHEN r IS NOT NULL THEN sum(r) OVER (PARTITION BY stock_id ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS VARCHAR) AS DECIMAL(10,4))
           AS cumulative_return
  FROM expected_ret)"""

REFERENCE_SQL = {
    "prices_upsert": _incoming_prices() + """
SELECT * FROM price_store p
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.stock_id = p.stock_id AND i.date = p.date)
UNION ALL SELECT * FROM incoming""",
    "metrics_upsert": _incoming_metrics() + """
SELECT * FROM metric_store m
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.stock_id = m.stock_id AND i.date = m.date)
UNION ALL SELECT * FROM incoming""",
    "price_store_drift": _incoming_prices() + """,
stored AS (SELECT * FROM price_store WHERE stock_id IN (SELECT id FROM stock_store))
SELECT coalesce(s.stock_id, i.stock_id) AS stock_id, coalesce(s.date, i.date) AS date,
       CASE WHEN s.stock_id IS NULL THEN 'new' WHEN i.stock_id IS NULL THEN 'stored_only'
            ELSE 'changed' END AS status,
       s.close AS stored_close, i.close AS incoming_close
FROM stored s FULL OUTER JOIN incoming i ON s.stock_id = i.stock_id AND s.date = i.date
WHERE s.stock_id IS NULL OR i.stock_id IS NULL
   OR (s.open, s.high, s.low, s.close, s.volume) IS DISTINCT FROM (i.open, i.high, i.low, i.close, i.volume)""",
    "store_integrity": """
WITH p AS (SELECT stock_id, date, count(*) AS n FROM price_store GROUP BY 1, 2),
m AS (SELECT stock_id, date, count(*) AS n FROM metric_store GROUP BY 1, 2)
SELECT 'price_store' AS source_table, stock_id, date, 'unknown_stock' AS rule FROM p
  WHERE stock_id NOT IN (SELECT id FROM stock_store)
UNION ALL SELECT 'metric_store', stock_id, date, 'unknown_stock' FROM m
  WHERE stock_id NOT IN (SELECT id FROM stock_store)
UNION ALL SELECT 'price_store', stock_id, date, 'duplicate_key' FROM p WHERE n > 1
UNION ALL SELECT 'metric_store', stock_id, date, 'duplicate_key' FROM m WHERE n > 1
UNION ALL SELECT 'price_store', stock_id, date, 'missing_metrics' FROM p
  WHERE (stock_id, date) NOT IN (SELECT (stock_id, date) FROM m)
UNION ALL SELECT 'metric_store', stock_id, date, 'missing_price' FROM m
  WHERE (stock_id, date) NOT IN (SELECT (stock_id, date) FROM p)""",
    "metric_store_check": "WITH " + _EXPECTED_METRICS + """
SELECT coalesce(e.stock_id, s.stock_id) AS stock_id, coalesce(e.date, s.date) AS date,
       CASE WHEN s.stock_id IS NULL THEN 'missing' WHEN e.stock_id IS NULL THEN 'extra'
            ELSE 'differs' END AS status
FROM expected e FULL OUTER JOIN metric_store s ON e.stock_id = s.stock_id AND e.date = s.date
WHERE s.stock_id IS NULL OR e.stock_id IS NULL
   OR (e.daily_return, e.volatility, e.cumulative_return)
      IS DISTINCT FROM (s.daily_return, s.volatility, s.cumulative_return)""",
}
