"""Jobs over minute bars, which follow the load rules of daily bars with a time in place of the date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.dates import parse_bar_time
from tickforge.functions.numeric import to_price
from tickforge.operators import ewma, long_history
from tickforge.operators import validation as V
from tickforge.plans import inputs
from tickforge.plans.bars import clean_bars
from tickforge.session import fresh_dir
from tickforge.sources.tables import read_table


def minute_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_records").withColumnRenamed("bar_time", "date")


def clean_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid minute bars of listed tickers, the latest version of each (ticker, time)."""
    mapped = V.mapped_records(minute_records(spark, tables_dir), inputs.sectors(spark, tables_dir),
                              with_labels=False, parse=parse_bar_time)
    return V.latest_version(mapped).withColumnRenamed("date", "time")


def intraday_bars(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Indicators of every clean minute bar.  Rejected records are written, with the rule that they
    break, to ``quarantine_dir`` (a new folder)."""
    rejected = V.quarantine_rows(minute_records(spark, tables_dir), inputs.sectors(spark, tables_dir), parse_bar_time)
    rejected.write.parquet(quarantine_dir or fresh_dir(spark, "minute-quarantine"))
    return long_history.bar_metrics(clean_minutes(spark, tables_dir))


def ewma_volatility(spark: SparkSession, tables_dir: str, decay: float = 0.94) -> DataFrame:
    """Volatility of each ticker after every minute bar, recent returns weighing most."""
    return ewma.ewma_volatility(clean_minutes(spark, tables_dir), decay)


def intraday_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars rolled up to days, beside the daily feed's close: 'missing', 'equal' or 'differs'
    (compared as stored, with 2 decimals)."""
    days = clean_minutes(spark, tables_dir).groupBy("ticker", F.to_date("time").alias("date")).agg(
        F.min_by("open", "time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"), F.try_sum("volume").alias("volume"), F.count("*").alias("bars"))
    feed = clean_bars(spark, tables_dir).select("ticker", "date", F.col("close").alias("feed_close"))
    same = to_price(F.col("close")) == to_price(F.col("feed_close"))
    return days.join(feed, ["ticker", "date"], "left").withColumn(
        "status", F.when(F.col("feed_close").isNull(), "missing").when(same, "equal").otherwise("differs"))
