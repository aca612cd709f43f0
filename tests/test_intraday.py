"""Minute bars: indicators in blocks equal those of one window per ticker, and days add up."""

import math
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tickforge.operators import indicators, long_history
from tickforge.plans import intraday


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_blocks_equal_whole_windows(spark, tables):
    minutes = intraday.clean_minutes(spark, tables).select("ticker", "time", "close").checkpoint()
    got = {(r.ticker, r.time): r for r in long_history.bar_metrics(minutes, block=60).collect()}
    whole = indicators.bar_metrics(minutes, order="time").withColumnRenamed("daily_return", "bar_return").collect()
    assert len(got) == len(whole) > 0
    names = ("prev_close", "bar_return", "volatility", "cumulative_return", "ma20", "ma50")
    for row in map(Row.asDict, whole):
        found = got[row["ticker"], row["time"]].asDict()
        for name in names:
            a, b = found[name], row[name]
            assert a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), name


def test_days_count_every_minute_bar(spark, tables):
    days = intraday.intraday_reconcile(spark, tables)
    assert days.agg(F.sum("bars")).first()[0] == intraday.intraday_bars(spark, tables).count()
    assert {r.status for r in days.select("status").distinct().collect()} <= {"missing", "equal", "differs"}


def test_times_of_day(spark):
    texts = ["2026-03-02 10:15:00", "2026-03-02T10:15:00", "2026-02-30 10:15:00", "2026-03-02", "2026-03-02 24:00:00", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(intraday.parse_bar_time(F.col("t"))).collect()
    assert [r[0] is not None for r in found] == [True, True, False, False, False, False]
