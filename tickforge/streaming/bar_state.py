"""Current bars, indicators and sector partials maintained from a stream of bar records.

State lives in Parquet tables partitioned by ``bucket``, a hash of the ticker.  Bars and indicators are kept as runs: a
micro-batch adds a run with the rows that it changes, and readers take the latest row of each (ticker, date).  A bucket's
runs are merged once there are ``RUNS`` of one level, so a row is rewritten a few times however many batches follow.
A micro-batch:

1. quarantines its rejected records (``quarantine/batch=<id>``);
2. stores its valid, mapped records' latest version per (ticker, date) as a run of bars.  The current bar is the one with
   the greatest (file_modified, source_file, record_index), so late records never override newer ones and replays change
   nothing;
3. recomputes the indicators of every ticker in the touched buckets over its whole current history and stores the rows
   from the ticker's first delivered bar on; earlier ones stay as they are.  Only volatility depends on later bars too; it is
   one number per ticker, so readers take it from the ticker's latest rows;
4. recomputes, per touched bucket, the partial sums and counts of daily returns per (date, sector), from which the sector
   daily returns are a small aggregate.

Only touched buckets are read and written: the new version references the other buckets' folders from earlier versions, and
no file is ever overwritten or deleted.  A batch becomes visible at once when its version is committed (tagged with the batch
id), so a replay after a stop either finds the batch committed and does nothing, or redoes it from the previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators import indicators as I
from tickforge.operators import validation as V
from tickforge.operators.joins import sized_broadcast
from tickforge.sources.store import TableStore

BAR_STATE_SCHEMA = ("ticker string, date date, open double, high double, low double, "
                    "close double, volume bigint, company string, sector string, "
                    "file_modified timestamp_ntz, source_file string, record_index int, bucket int")
METRIC_STATE_SCHEMA = ("ticker string, date date, close double, prev_close double, daily_return double, "
                       "volatility double, cumulative_return double, ma20 double, ma50 double, batch bigint, bucket int")
SECTOR_PART_SCHEMA = "date date, sector string, s double, c bigint, bucket int"
QUARANTINE_SCHEMA = ("source_file string, record_index int, rule string, ticker string, "
                     "date string, open double, high double, low double, close double, volume bigint")
VERSION = ("file_modified", "source_file", "record_index")
VALUES = ("open", "high", "low", "close", "volume", "company", "sector")
METRICS = ("close", "prev_close", "daily_return", "volatility", "cumulative_return", "ma20", "ma50")
RUNS = 10                                       # runs of one level that are merged into one of the next


def latest(rows: DataFrame, order: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """The row with the greatest ``order`` of each (ticker, date)."""
    best = rows.groupBy("ticker", "date").agg(F.max(F.struct(*order, *values)).alias("v"))
    return best.select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in (*values, *order)])


class BarState:
    """The state of one bar stream: a ``TableStore`` whose tables ``bars``, ``metrics`` and
    ``sector_parts`` are bucketed by ticker hash and whose ``quarantine`` has one part per
    micro-batch.  Each applied micro-batch is one committed version tagged with its id."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.store = TableStore(spark, self.root)

    def read(self, table: str, schema: str) -> DataFrame:
        if table not in self.store.parts():
            return self.spark.createDataFrame([], schema)
        return self.store.read(table)

    def bucket_of(self, ticker: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(ticker), F.lit(self.buckets)).cast("int")

    def bars(self) -> DataFrame:
        return latest(self.read("bars", BAR_STATE_SCHEMA), VERSION, VALUES).select(*V.BAR_COLUMNS, "company", "sector")

    def metrics(self) -> DataFrame:
        rows = self.read("metrics", METRIC_STATE_SCHEMA)
        volatility = rows.groupBy("ticker").agg(F.max_by("volatility", "batch").alias("volatility"))
        current = latest(rows, ("batch",), tuple(c for c in METRICS if c != "volatility"))
        return current.join(volatility, "ticker").select("ticker", "date", *METRICS)

    def quarantine(self) -> DataFrame:
        return self.read("quarantine", QUARANTINE_SCHEMA)

    def sector_daily_returns(self) -> DataFrame:
        parts = self.read("sector_parts", SECTOR_PART_SCHEMA)
        return (parts.groupBy("date", "sector")
                .agg(F.try_divide(F.sum("s"), F.sum("c")).alias("avg_daily_return")))


def batch_candidates(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """The latest version of each (ticker, date) among a batch's valid, mapped records."""
    return latest(V.mapped_records(records, sectors), VERSION, VALUES)


def add_run(store: TableStore, parts: dict[str, str], rows: DataFrame, name: str, batch_id: int,
            order: tuple[str, ...], values: tuple[str, ...]) -> dict[str, str]:
    """Store ``rows`` as a new run of each bucket that they touch and merge the runs of a full level.

    Adds the runs' folders to ``parts`` under ``bucket.level.batch``; returns the new run's folder of each bucket."""
    new = written = store.write_buckets(rows, name)
    level = 0
    while True:
        parts.update({f"{bucket}.{level}.{batch_id}": folder for bucket, folder in written.items()})
        runs = {b: [key for key in parts if key.startswith(f"{b}.{level}.")] for b in written}
        folders = [parts.pop(key) for keys in runs.values() if len(keys) >= RUNS for key in keys]
        if not folders:
            return new
        stored = rows.sparkSession.read.schema(rows.schema).parquet(*folders)
        written = store.write_buckets(latest(stored, order, (*values, "bucket")).select(*rows.columns), name)
        level += 1


def apply_bar_batch(state: BarState, records: DataFrame, sectors: DataFrame, batch_id: int,
                    with_metrics: bool = True, with_sectors: bool = True) -> None:
    """Apply one micro-batch of raw bar records to the state, as one committed version.

    A batch whose version is already committed (a replay after a stop) changes nothing.
    """
    spark, store = state.spark, state.store
    tag = f"batch-{batch_id}"
    if store.committed(tag):
        return
    base, parts, schemas = store.snapshot()

    rejected = V.quarantine_rows(records, sectors)
    parts.setdefault("quarantine", {})[str(batch_id)] = store.write(rejected, "quarantine")
    schemas["quarantine"] = rejected.schema

    candidates = batch_candidates(records, sectors).withColumn("bucket", state.bucket_of(F.col("ticker")))
    runs = parts.setdefault("bars", {})
    touched = add_run(store, runs, candidates, "bars", batch_id, VERSION, VALUES)
    schemas["bars"] = candidates.schema
    if touched and (with_metrics or with_sectors):
        stored = spark.read.schema(candidates.schema).parquet(*[f for key, f in runs.items() if key.split(".")[0] in touched])
        # Dealt by ticker once, for the choice of versions and for the indicators.
        closes = latest(stored.repartition("ticker"), VERSION, ("close", *["sector"] * with_sectors, "bucket")).drop(*VERSION)
        metrics = I.bar_metrics(closes)
        if with_sectors:
            metrics = metrics.persist()
        delivered = spark.read.schema(candidates.schema).parquet(*touched.values())
        since = delivered.groupBy("ticker").agg(F.min("date").alias("since"))
        changed = (metrics.join(since, "ticker").where(F.col("date") >= F.col("since"))
                   .select("ticker", "date", *METRICS, F.lit(batch_id).cast("bigint").alias("batch"), "bucket"))
        add_run(store, parts.setdefault("metrics", {}), changed, "metrics", batch_id, ("batch",), METRICS)
        schemas["metrics"] = changed.schema
        if with_sectors:
            sector_parts = (metrics.groupBy("bucket", "date", "sector")
                            .agg(F.sum("daily_return").alias("s"), F.count("daily_return").alias("c"))
                            .select("date", "sector", "s", "c", "bucket"))
            parts.setdefault("sector_parts", {}).update(store.write_buckets(sector_parts, "sector_parts"))
            schemas["sector_parts"] = sector_parts.schema
            metrics.unpersist()
    store.commit(parts, schemas, tag, based_on=base)


def start_bar_stream(records: DataFrame, sectors: DataFrame, state: BarState, checkpoint_dir: str,
                     with_metrics: bool = True, with_sectors: bool = True,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start applying a stream of raw bar records to ``state``.

    ``sectors`` is the (fixed) sector map; its size is checked before it is broadcast.
    """
    fixed_sectors = sized_broadcast(sectors)

    def apply(df: DataFrame, batch_id: int) -> None:
        apply_bar_batch(state, df, fixed_sectors, batch_id, with_metrics, with_sectors)

    writer = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
