"""Streaming jobs keep progress across restarts: nothing is skipped or applied twice."""

import datetime as dt
import os

import pytest

from tickforge.operators.indicators import bar_metrics
from tickforge.session import fresh_dir
from tickforge.streaming import bar_state as S
from tickforge.streaming import minute_rollup, silence

SECTORS_SCHEMA = "ticker string, company string, sector string"
RECORDS_SCHEMA = ("source_file string, file_modified timestamp_ntz, record_index int, "
                  "ticker string, date string, open double, high double, low double, "
                  "close double, volume bigint, sector string, company string")


def _land(folder, name, body, stamp):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(body)
    os.utime(path, (stamp, stamp))


def test_bar_stream_late_records_never_override(spark):
    run = fresh_dir(spark, "bar-stream-restart-test")
    landing, ck = os.path.join(run, "landing"), os.path.join(run, "ck")
    sectors = spark.createDataFrame([("AAA", "A Co", "TECH")], SECTORS_SCHEMA)
    state = S.BarState(spark, os.path.join(run, "state"), buckets=4)
    new = dt.datetime(2026, 2, 1)
    old = dt.datetime(2026, 1, 1)

    def land(batch, rows):
        spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"b{batch}"))

    def run_stream():
        stream = spark.readStream.schema(RECORDS_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        S.start_bar_stream(stream, sectors, state, ck).awaitTermination()

    land(1, [("n.yaml", new, 0, "AAA", "2026-01-02", 1.0, 1.0, 1.0, 12.0, 5, None, None),
             ("n.yaml", new, 1, "AAA", "2026-01-03", 1.0, 1.0, 1.0, 13.0, 5, None, None)])
    run_stream()
    # A restatement that is older than the stored version arrives late and must lose.
    land(2, [("o.yaml", old, 0, "AAA", "2026-01-02", 1.0, 1.0, 1.0, 99.0, 5, None, None),
             ("o.yaml", old, 1, "AAA", "", 1.0, 1.0, 1.0, 99.0, 5, None, None)])
    run_stream()
    run_stream()
    closes = sorted((r.date, r.close) for r in state.bars().collect())
    assert closes == [(dt.date(2026, 1, 2), 12.0), (dt.date(2026, 1, 3), 13.0)]
    metrics = sorted((r.date, r.daily_return) for r in state.metrics().collect())
    assert metrics[0][1] is None and abs(metrics[1][1] - (13.0 / 12.0 - 1)) < 1e-12
    quarantined = state.quarantine().select("rule").collect()
    assert [r.rule for r in quarantined] == ["bad_date"]


def test_bar_batches_store_only_what_they_change(spark, monkeypatch):
    """Made-up bars: a day for each of two tickers a batch, and at the end a correction of one earlier day."""
    monkeypatch.setattr(S, "RUNS", 3)
    sectors = spark.createDataFrame([("AAA", "A Co", "TECH"), ("BBB", "B Co", "TECH")], SECTORS_SCHEMA)
    state = S.BarState(spark, os.path.join(fresh_dir(spark, "bar-runs-test"), "state"), buckets=1)
    closes = {}
    for batch in range(8):
        days = {("AAA", batch + 1): 10.0 + batch, ("BBB", batch + 1): 20.0 - batch} if batch < 7 else {("AAA", 6): 30.0}
        closes |= days
        rows = [("f.yaml", dt.datetime(2026, 2, 1 + batch), i, ticker, f"2026-01-{day:02}", 1.0, 1.0, 1.0, close, 5, None, None)
                for i, ((ticker, day), close) in enumerate(days.items())]
        S.apply_bar_batch(state, spark.createDataFrame(rows, RECORDS_SCHEMA), sectors, batch)
        newest = [folder for key, folder in state.store.parts()["metrics"].items() if key.startswith("0.0.")]
        if batch in (0, 1, 3, 4, 6, 7):                        # the others merge what is stored
            changed = spark.read.parquet(*newest).where(f"batch = {batch}").count()
            assert changed == 2, "the last correction changes its own day and the next"
    assert len(state.store.parts()["bars"]) == 4               # two merged runs and two new ones
    assert {(r.ticker, r.date.day): r.close for r in state.bars().collect()} == closes
    bars = spark.createDataFrame([(t, dt.date(2026, 1, d), c) for (t, d), c in closes.items()], "ticker string, date date, close double")
    expected = bar_metrics(bars).select(state.metrics().columns)
    assert sorted(map(tuple, state.metrics().collect())) == sorted(map(tuple, expected.collect()))
    returns = expected.groupBy("date").agg({"daily_return": "avg"}).collect()
    found = {r.date: r.avg_daily_return for r in state.sector_daily_returns().collect()}
    assert found == {r[0]: pytest.approx(r[1]) if r[1] is not None else None for r in returns}


def test_silence_watch_resumes(spark):
    """Made-up arrivals: A falls silent and returns, B stays silent, C is seen exactly 45 days before the end."""
    run = fresh_dir(spark, "silence-restart-test")
    landing, out, ck = (os.path.join(run, p) for p in ("landing", "out", "ck"))
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    batches = [[("a ", day(0)), ("B", day(1)), ("A", day(1)), ("A", day(1))],
               [("C", day(40)), (None, day(47))],                   # only the record without a ticker tells that time has passed
               [("A", day(60)), (" ", day(85))]]
    found = []
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, "ticker string, file_modified timestamp_ntz").coalesce(1).write.parquet(os.path.join(landing, f"b{n}"))
        for _ in range(2):                                         # the second run finds nothing new
            stream = spark.readStream.schema("ticker string, file_modified timestamp_ntz").option("recursiveFileLookup", "true").parquet(landing)
            silence.start_silence_watch(stream, out, ck).awaitTermination()
        found.append(sorted((tuple(r) for r in silence.silences(spark, out).collect()), key=str))
    assert found == [[], [("A", day(1), None), ("B", day(1), None)], [("A", day(1), day(60)), ("B", day(1), None)]]
    alerts = spark.read.parquet(os.path.join(out, "alerts")).where("resumed_at IS NULL")
    assert sorted(r.ticker for r in alerts.collect()) == ["A", "B"]


def test_minute_rollup_resumes(spark):
    """Made-up minutes: a restatement in time wins, one that comes two days late is kept apart."""
    run = fresh_dir(spark, "minute-restart-test")
    landing, out, ck = (os.path.join(run, p) for p in ("landing", "out", "ck"))
    sectors = spark.createDataFrame([("AAA", "A Co", "TECH")], SECTORS_SCHEMA)
    hour = dt.datetime(2026, 3, 2, 10)
    end = hour + dt.timedelta(hours=1)

    def row(file, landed, minute, close, ticker="AAA", volume=5):
        return (file, landed, minute, ticker, f"2026-03-02 10:{minute:02}:00", close, close, close, close, volume, None, None)

    landed = end + dt.timedelta(days=2)
    batches = [[row("a", end, 1, 10.0), row("a", end, 2, 12.0), row("a", end, 2, 12.0), row("a", end, 3, 1.0, "ZZZ")],
               [row("b", landed - dt.timedelta(seconds=1), 1, 11.0)],
               [row("c", landed, 2, 99.0), row("c", landed, 2, 99.0)]]
    found = []
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"b{n}"))
        for _ in range(2):
            stream = spark.readStream.schema(RECORDS_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
            for query in minute_rollup.start_minute_rollup(stream, sectors, out, ck):
                query.awaitTermination()
        found += [tuple(r) for r in minute_rollup.hourly_bars(spark, out).collect()]
    assert found == [("AAA", hour, 10.0, 12.0, 10.0, 12.0, 10, 2, 0), ("AAA", hour, 11.0, 12.0, 11.0, 12.0, 10, 2, 0),
                     ("AAA", hour, 11.0, 12.0, 11.0, 12.0, 10, 2, 1)]
