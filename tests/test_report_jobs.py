"""The one-pass market report and the wide pivots agree with the individual reports."""

import os

import pytest
from pyspark.sql import functions as F

from tickforge.operators import panel as P
from tickforge.operators.calendar import missing_bars
from tickforge.operators.panel import risk_report
from tickforge.plans import dashboard, inputs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    """Sorted rows with doubles rounded to 9 decimals (summation order may differ)."""
    out = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_market_report_tables_match_single_reports(spark, tables):
    listing = {r.report: r for r in dashboard.market_report(spark, tables).collect()}
    panel = inputs.panel(spark, tables)
    singles = {
        "top_volatile": P.top_volatile(panel),
        "summary_stats": P.summary_stats(panel),
        "market_overview": P.market_overview(panel),
        "sector_returns": P.sector_returns(panel),
        "yearly_ranking": P.yearly_ranking(panel),
    }
    for name, expected in singles.items():
        got = spark.read.parquet(listing[name].path)
        assert listing[name].rows == got.count()
        assert rows(got.select(*expected.columns)) == rows(expected), name


def test_returns_pivot_unpivots_to_the_panel(spark, tables):
    wide = dashboard.returns_pivot(spark, tables)
    got = rows(wide.select("date", F.explode("returns").alias("ticker", "value")).select("ticker", "date", "value"))
    panel = dashboard.analysis_panel(spark, tables)
    assert got == rows(panel.select("ticker", "date", "daily_return"))


def test_returns_pivot_holds_more_tickers_than_spark_pivots(spark, tmp_path):
    many = spark.range(1, 10_002)
    day = F.lit("2026-01-05").cast("date").alias("date")
    many.select("id", F.concat(F.lit("T"), "id").alias("ticker"), F.lit("n").alias("name"),
                F.lit("s").alias("sector")).write.parquet(str(tmp_path / "stock_store.parquet"))
    key = many.select(F.col("id").alias("stock_id"), day)
    key.select("*", *[F.lit(1).cast("decimal(10,2)").alias(c) for c in ("open", "high", "low", "close")],
               F.lit(1).cast("long").alias("volume")).write.parquet(str(tmp_path / "price_store.parquet"))
    key.select("*", *[F.lit(0.1).cast("decimal(10,4)").alias(c) for c in ("daily_return", "volatility", "cumulative_return")]
               ).write.parquet(str(tmp_path / "metric_store.parquet"))
    assert dashboard.returns_pivot(spark, str(tmp_path)).select(F.size("returns")).first()[0] == 10_001


def test_range_reports_see_the_whole_panel_by_default(spark, tables):
    assert rows(dashboard.date_range_summary(spark, tables)) == rows(dashboard.summary_stats(spark, tables))


def test_risk_report_by_hand(spark):
    panel = spark.createDataFrame(
        [("A", 1, 10.0, None), ("A", 2, 20.0, 2.0), ("A", 3, 15.0, -2.0), ("A", 4, 5.0, 4.0),
         ("B", 2, 1.0, 0.0), ("B", 3, 2.0, 0.0), ("B", 4, 3.0, 0.0), ("C", 1, 0.0, None)],
        "ticker string, d int, close double, daily_return double").withColumn("date", F.date_from_unix_date("d"))
    found = {r["ticker"]: (r["beta"], r["max_drawdown"], r["trough_date"] and r["trough_date"].day)
             for r in risk_report(panel).collect()}
    assert found == {"A": (2.0, 75.0, 5), "B": (0.0, 0.0, 3), "C": (None, None, None)}


def test_beta_is_null_when_the_market_stands_still(spark):
    """A market mean of 0.2 on every date, over one, two or three tickers, is constant."""
    rows = [("A", 1, 0.1), ("B", 1, 0.3), ("A", 2, 0.2), ("A", 3, 0.1), ("B", 3, 0.2), ("C", 3, 0.3), ("C", 2, 0.2)]
    panel = spark.createDataFrame(rows, "ticker string, d int, daily_return double").select(
        "ticker", "daily_return", F.date_from_unix_date("d").alias("date"), F.lit(1.0).alias("close"))
    assert {r.beta for r in risk_report(panel).collect()} == {None}


def test_equal_sectors_rank_by_name(spark):
    """0.1 + 0.2 + 0.3 is a little more than 0.6 in binary; the sectors still tie."""
    rows = [("A", "Y", 1, 0.1), ("A", "Y", 2, 0.2), ("A", "Y", 3, 0.3), ("B", "X", 1, 0.6)]
    panel = spark.createDataFrame(rows, "ticker string, sector string, d int, daily_return double").select(
        "ticker", "sector", "daily_return", F.date_from_unix_date("d").alias("date"))
    assert [(r["rank"], r.sector, r.monthly_return) for r in P.sector_rotation(panel).orderBy("rank").collect()] == [
        (1, "X", 0.6), (2, "Y", 0.6)]


def test_missing_bars_by_hand(spark):
    bars = spark.createDataFrame([("A", 1), ("B", 2), ("B", 3), ("A", 4), ("B", 5), ("A", 8), ("B", 8)], "ticker string, d int")
    found = rows(missing_bars(bars.select("ticker", F.date_from_unix_date("d").alias("date"))))
    assert [(t, first.day - 1, last.day - 1, n) for t, first, last, n in found] == [("A", 2, 3, 2), ("A", 5, 5, 1), ("B", 4, 4, 1)]


def test_sector_pivot_unpivots_to_sector_daily_returns(spark, tables):
    wide = dashboard.sector_pivot(spark, tables)
    sectors = [c for c in wide.columns if c != "date"]
    long = wide.select("date", F.explode(F.map_from_arrays(
        F.array(*[F.lit(s) for s in sectors]), F.array(*[F.col(f"`{s}`") for s in sectors]))))
    got = rows(long.where(F.col("value").isNotNull()).select("key", "date", "value"))
    daily = dashboard.sector_daily_returns(spark, tables).where(F.col("avg_daily_return").isNotNull())
    want = rows(daily.select(F.coalesce("sector", F.lit("null")), "date", "avg_daily_return"))
    assert got == want


def test_command_line_run_from_another_folder(data_dir, tmp_path):
    """The runner works when started outside the repository: worker code is shipped by value."""
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = tmp_path / "top"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    args = ["approx_ticker_correlation", os.path.join(data_dir, "sf0.001"), str(out),
            "--format", "csv", "--master", "local[2]"]
    # Only the driver process has the package on its path; the Python workers do not.
    script = (f"import sys; sys.path.insert(0, {root!r}); "
              f"from tickforge.__main__ import main; main({args!r})")
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = [line for f in out.glob("*.csv") for line in f.read_text().splitlines()]
    assert lines and lines[0] == "ticker_a,ticker_b,correlation"
