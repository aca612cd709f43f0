"""A 13-bar panel with hand-computed indicators and reports."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickforge.operators import indicators as I
from tickforge.operators import panel as P
from tickforge.operators.calendar import calendar_table
from tickforge.plans.store import stored_metrics, stored_prices

DATES = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
CLOSES = {
    "AAA": [100, 110, 99, 99],
    "BBB": [50, 40, 50, 55],
    "CCC": [20, 20, 20, 20],
    "DDD": [None, None, None, 10],
}
SECTORS = {"AAA": "TECH", "BBB": "TECH", "CCC": "BANK", "DDD": "BANK"}


@pytest.fixture(scope="module")
def bars(spark):
    rows = []
    for ticker, closes in CLOSES.items():
        for day, close in zip(DATES, closes):
            if close is not None:
                c = float(close)
                rows.append((ticker, day, c, c, c, c, 100, ticker + " Co", SECTORS[ticker]))
    return spark.createDataFrame(
        rows, "ticker string, date date, open double, high double, low double, close double, "
              "volume bigint, company string, sector string")


@pytest.fixture(scope="module")
def metrics(bars):
    return {(r.ticker, r.date): r for r in I.bar_metrics(bars).collect()}


@pytest.fixture(scope="module")
def panel(spark, bars):
    stocks = spark.createDataFrame(
        [(i + 1, t, t + " Co", SECTORS[t]) for i, t in enumerate(sorted(CLOSES))],
        "id bigint, ticker string, name string, sector string")
    prices = stored_prices(bars, stocks)
    metrics = stored_metrics(I.bar_metrics(bars), stocks)
    return P.analysis_panel(stocks, prices, metrics, keep_ids=True).cache()


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def column(metrics, ticker, name):
    return [metrics[(ticker, d)][name] for d in DATES if (ticker, d) in metrics]


def test_daily_and_cumulative_returns(metrics):
    expected = {
        "AAA": ([None, 0.1, -0.1, 0.0], [None, 0.1, 0.0, 0.0]),
        "BBB": ([None, -0.2, 0.25, 0.1], [None, -0.2, 0.05, 0.15]),
        "CCC": ([None, 0.0, 0.0, 0.0], [None, 0.0, 0.0, 0.0]),
        "DDD": ([None], [None]),
    }
    for ticker, (ret, cum) in expected.items():
        assert all(approx(a, b) for a, b in zip(column(metrics, ticker, "daily_return"), ret))
        assert all(approx(a, b) for a, b in zip(column(metrics, ticker, "cumulative_return"), cum))


def test_volatility_covers_whole_history(metrics):
    assert approx(metrics[("AAA", DATES[0])]["volatility"], 0.1)
    assert approx(metrics[("BBB", DATES[-1])]["volatility"], 0.229129)
    assert metrics[("CCC", DATES[0])]["volatility"] == 0.0
    assert metrics[("DDD", DATES[-1])]["volatility"] is None


def test_rsi(bars):
    got = {(r.ticker, r.date): r.rsi for r in I.rsi(bars).collect()}
    assert [got[("AAA", d)] for d in DATES][0] is None
    assert approx(got[("AAA", DATES[1])], 100.0)
    assert approx(got[("AAA", DATES[2])], 47.619048)
    assert approx(got[("BBB", DATES[3])], 60.0)
    assert all(got[("CCC", d)] is None for d in DATES)


def test_overview_uses_rounded_stored_returns(panel):
    row = P.market_overview(panel).first()
    assert approx(row.avg_daily_return, 1.666667)
    assert approx(row.green_pct, 25.0)
    assert approx(row.red_pct, 50.0)


def test_best_and_worst(panel):
    totals = P.latest_cumulative_return(panel)
    best = [(r.ticker, r.total_return) for r in P.top_n(totals, "total_return", 10).orderBy("rank").collect()]
    assert [t for t, _ in best] == ["BBB", "AAA", "CCC", "DDD"]
    worst = P.top_n(totals, "total_return", 10, descending=False).orderBy("rank").collect()
    assert [r.ticker for r in worst] == ["AAA", "CCC", "BBB", "DDD"]


def test_sector_and_monthly_returns(panel):
    sectors = {r.sector: r.avg_daily_return for r in P.sector_returns(panel).collect()}
    assert approx(sectors["BANK"], 0.0) and approx(sectors["TECH"], 2.5)
    monthly = {(r.month, r.ticker): r.monthly_return for r in P.monthly_returns(panel).collect()}
    assert approx(monthly[("2024-01", "AAA")], 10) and approx(monthly[("2024-01", "BBB")], -20)
    assert approx(monthly[("2024-02", "BBB")], 35) and monthly[("2024-02", "DDD")] == 0


def test_summary_stats(panel):
    got = {r.ticker: r for r in P.summary_stats(panel).collect()}
    assert (got["AAA"].avg_price, got["AAA"].avg_daily_return, got["AAA"].volatility,
            got["AAA"].total_return, got["AAA"].avg_volume) == (102.0, 0.0, 10.0, 0.0, 100.0)
    assert approx(got["BBB"].volatility, 22.9129)
    assert got["DDD"].avg_daily_return is None and got["DDD"].volatility is None


def test_calendar_weeks(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 12, 30), dt.date(2025, 1, 1)]
    df = spark.createDataFrame([("X", d) for d in days], "ticker string, date date")
    rows = {r.date: r for r in calendar_table(df).collect()}
    assert [rows[d].day_of_week for d in days] == [0, 1, 0, 2]
    assert [rows[d].week_of_year for d in days] == [1, 1, 1, 1]
    assert [rows[d].year_week for d in days] == ["2024-W00", "2024-W00", "2024-W52", "2025-W00"]
    assert [rows[d].trading_day_of_week for d in days] == [1, 2, 3, 1]
    iso = {r.date: r for r in calendar_table(df, iso_year=True).collect()}
    assert [iso[d].trading_day_of_week for d in days] == [1, 2, 1, 2]
    assert rows[dt.date(2024, 12, 30)].days_since_last_trade == 363


def test_moving_averages_need_full_windows(spark):
    rows = [("T", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(60)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = sorted(I.bar_metrics(df).collect(), key=lambda r: r.date)
    assert got[18].ma20 is None and got[19].ma20 == pytest.approx(10.5)
    assert got[48].ma50 is None and got[49].ma50 == pytest.approx(25.5)
    vol = sorted(I.rolling_volatility(I.bar_metrics(df), n=30).collect(), key=lambda r: r.date)
    assert vol[29].rolling_volatility is None and vol[30].rolling_volatility is not None
    assert not math.isnan(vol[59].rolling_volatility)


def test_moving_averages_keep_digits_after_a_large_price(spark):
    rows = [("T", dt.date(2020, 1, 1) + dt.timedelta(days=i), 9e7 if i < 30 else 0.02) for i in range(60)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    assert I.bar_metrics(df).orderBy(F.desc("date")).first().ma20 == pytest.approx(0.02, rel=1e-12)


def test_small_helpers(spark):
    from tickforge.functions.dates import format_date
    from tickforge.functions.numeric import format_percent, round_half_even, to_metric, to_price
    from tickforge.operators.panel import month_slice
    from tickforge.sources.tables import union_sources
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1.005, 0.00125, 2.5e-5, dt.date(2024, 1, 5))],
                               "p double, m double, e double, d date")
    row = df.select(to_price(F.col("p")).alias("p"), to_metric(F.col("m")).alias("m"),
                    round_half_even(F.col("e") * 10).alias("e"), format_percent(F.lit(12.3)).alias("f"),
                    format_date(F.col("d")).alias("d")).first()
    assert float(row.p) == 1.01 and float(row.m) == 0.0013 and row.e == 0.0002
    assert row.f == "12.30%"
    assert row.d == "2024-01-05"
    monthly = spark.createDataFrame([("2024-01", "A", 1.0), ("2024-02", "A", 2.0)],
                                    "month string, ticker string, monthly_return double")
    assert month_slice(monthly, "2024-02").count() == 1
    a = spark.createDataFrame([(1, "x")], "id int, t string")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(tuple(r) for r in union_sources(a, b).collect()) == [(1, "x"), (2, None)]
