"""Alerts for tickers whose files stop arriving.

Time passes with the stream: it is the latest modification time of any file read so far.  Each ticker keeps its last
arrival in Spark's state store with a timer for the moment at which its silence begins, so an alert does not wait for the
ticker to return.  Alerts go to a table through Spark's file sink, which neither repeats nor loses one after a restart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tickforge.functions.dates import as_instant, from_instant
from tickforge.functions.text import normalize_ticker
from tickforge.streaming import started

ALERT_SCHEMA = "ticker string, last_seen bigint, resumed_at bigint"
SLACK = 1_000_000                               # microseconds that the watermark stays behind the latest file


def start_silence_watch(records: DataFrame, out_dir: str, checkpoint_dir: str, days: int = 45, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Watch a stream of raw bar records, ordered by ``file_modified``, for tickers silent for more than ``days`` days.

    Records without a ticker only move the time.  Times are held as microseconds.
    """
    limit = days * 86_400_000_000

    def watch(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:                                       # neither ticker nor time
            return
        seen = [state.get[0]] if state.exists else []
        if state.hasTimedOut:
            yield pd.DataFrame({"ticker": key, "last_seen": seen, "resumed_at": pd.array([None], "Int64")})
            state.update(tuple(seen))                            # stored again without its timer
            return
        seen = np.unique(np.concatenate([seen, *(b["seen"].to_numpy() for b in batches)]).astype(np.int64))
        gaps = np.flatnonzero(np.diff(seen) > limit)
        if len(gaps):
            yield pd.DataFrame({"ticker": key[0], "last_seen": seen[gaps], "resumed_at": pd.array(seen[gaps + 1], "Int64")})
        state.update((int(seen[-1]),))
        due = (int(seen[-1]) + limit - SLACK) // 1000
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))

    ticker = normalize_ticker(F.col("ticker"))
    arrivals = (records.select(F.when(ticker != "", ticker).alias("ticker"), as_instant(F.col("file_modified")).alias("at"))
                .withWatermark("at", f"{SLACK // 1_000_000} seconds")
                # Naming the time keeps this filter behind the watermark, which rows without a ticker move too.
                .where(F.col("ticker").isNotNull() | F.col("at").isNull()))
    alerts = arrivals.select("ticker", "at", F.unix_micros("at").alias("seen")).groupBy("ticker").applyInPandasWithState(
        watch, ALERT_SCHEMA, "last_seen bigint", "append", "EventTimeTimeout")
    return started(alerts.writeStream.format("parquet").option("path", os.path.join(out_dir, "alerts"))
                   .option("checkpointLocation", checkpoint_dir), available_now, processing_time)


def silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per silence so far: the last arrival before it and the first one after it, if any."""
    found = spark.read.schema(ALERT_SCHEMA).parquet(os.path.join(out_dir, "alerts"))
    time = {c: from_instant(F.timestamp_micros(c)).alias(c) for c in ("last_seen", "resumed_at")}
    return found.groupBy("ticker", "last_seen").agg(F.max("resumed_at").alias("resumed_at")).select("ticker", *time.values())
