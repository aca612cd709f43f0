"""Hourly bars from minute records as they arrive, with late records kept in a table of their own.

A record is late if its file landed two days or more after the end of its hour.  This depends on the record alone, so
neither batch sizes nor restarts change it.  Two streaming queries share the work: one appends late records to a
table, the other keeps the records of each open hour in Spark's state store and appends the hour's new totals whenever
they change.  Hours that can get no more records leave the state.

Records must arrive in the order of their files' modification time, and bars are not dated after their file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.dates import as_instant, from_instant, parse_bar_time
from tickforge.operators import validation as V
from tickforge.operators.joins import sized_broadcast
from tickforge.streaming import started

VERSION = ("file_modified", "source_file", "record_index")
HOUR_SCHEMA = ("ticker string, hour timestamp_ntz, open double, high double, low double, close double, volume bigint, "
               "bars bigint, batch bigint")
LATE_SCHEMA = ("ticker string, time timestamp_ntz, open double, high double, low double, close double, volume bigint, "
               "file_modified timestamp_ntz, source_file string, record_index int, hour timestamp_ntz")


def _winners(records: Column) -> Column:
    """Of records sorted by time and version, the last of each time."""
    return F.filter(records, lambda x, i: (i == F.size(records) - 1) | (F.get(records, i + 1)["time"] != x["time"]))


def hour_totals(rows: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and number of the bars in ``records``, one hour's records."""
    bars = F.col("bars")
    volume = F.aggregate(bars, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, x["volume"]))
    return rows.withColumn("bars", _winners(F.array_sort("records"))).select(
        "ticker", "hour", F.get(bars, F.lit(0))["open"].alias("open"), F.array_max(F.transform(bars, lambda x: x["high"])).alias("high"),
        F.array_min(F.transform(bars, lambda x: x["low"])).alias("low"), F.element_at(bars, -1)["close"].alias("close"),
        volume.alias("volume"), F.size(bars).cast("bigint").alias("bars"))


def start_minute_rollup(records: DataFrame, sectors: DataFrame, out_dir: str, checkpoint_dir: str, patience_days: int = 2,
                        available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start rolling up a stream of raw minute records (``date`` holds the time as text) of the tickers in ``sectors``.

    A batch that is repeated after a stop appends the same totals again; readers take an hour's latest batch.
    """
    minutes = V.mapped_records(records, sized_broadcast(sectors), with_labels=False, parse=parse_bar_time)
    minutes = minutes.withColumnRenamed("date", "time").withColumn("hour", F.date_trunc("hour", "time").cast("timestamp_ntz"))
    late = F.col("file_modified") >= F.col("hour") + F.expr(f"INTERVAL {24 * patience_days + 1} HOURS")
    kept_apart = (minutes.where(late).writeStream.format("parquet").option("path", os.path.join(out_dir, "late"))
                  .option("checkpointLocation", os.path.join(checkpoint_dir, "late")))

    columns = F.struct("time", *VERSION, *V.PRICE_COLUMNS, "volume")
    hours = (minutes.where(~late).withColumn("at", as_instant(F.col("time")))
             .withWatermark("at", f"{24 * patience_days + 1} hours")
             .groupBy("ticker", F.window("at", "1 hour").alias("span")).agg(F.collect_set(columns).alias("records"))
             .select("ticker", from_instant(F.col("span.start")).alias("hour"), "records"))

    def append(rows: DataFrame, batch_id: int) -> None:
        hour_totals(rows).withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(os.path.join(out_dir, "hours"))

    rolled = (hours.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "hours")))
    return [started(w, available_now, processing_time) for w in (kept_apart, rolled)]


def late_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late records, each once however often it was delivered."""
    return spark.read.schema(LATE_SCHEMA).parquet(os.path.join(out_dir, "late")).dropDuplicates([*VERSION, "ticker", "time"])


def hourly_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per ticker and hour with any record so far: the bar and the number of late records left out of it."""
    values = ("open", "high", "low", "close", "volume", "bars")
    rolled = (spark.read.schema(HOUR_SCHEMA).parquet(os.path.join(out_dir, "hours"))
              .groupBy("ticker", "hour").agg(F.max_by(F.struct(*values), "batch").alias("bar")))
    late = late_records(spark, out_dir).groupBy("ticker", "hour").agg(F.count("*").alias("late_records"))
    return rolled.join(late, ["ticker", "hour"], "full_outer").select(
        "ticker", "hour", *[F.col(f"bar.{c}").alias(c) for c in values[:-1]], F.coalesce("bar.bars", F.lit(0)).alias("bars"),
        F.coalesce("late_records", F.lit(0)).alias("late_records"))
