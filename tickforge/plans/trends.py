"""Longer views of the stored panel: look-back periods, tail risk, common factors and links between tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.dates import format_date, month_key
from tickforge.functions.numeric import format_percent
from tickforge.operators import factors, panel as P, rollups as R
from tickforge.operators.correlation import pairwise_correlation
from tickforge.operators.spanning_tree import spanning_tree, strongest_links
from tickforge.plans import inputs
from tickforge.plans.dashboard import PANEL_CTE
from tickforge.session import fresh_dir


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def month_movers(spark: SparkSession, tables_dir: str, month: str | None = None, n: int = 5) -> DataFrame:
    """The gainers and losers of one month (``yyyy-MM``; the latest unless given), as the page shows them.

    Only the chosen month's rows leave the scans.  ``shown`` is the return as text, ``up_to`` the month's last day with rows.
    """
    panel = inputs.panel(spark, tables_dir)
    if month is None:
        month = inputs.prices(spark, tables_dir).agg(month_key(F.max("date"))).first()[0]
    if month is None:
        rows = panel.limit(0)
    else:
        start = F.to_date(F.lit(f"{month}-01"))
        rows = panel.where(F.col("date").between(start, F.last_day(start)))
    last = rows.agg(F.max("date"))
    movers = P.monthly_performers(P.month_slice(P.monthly_returns(rows), month or ""), n)
    return movers.select("side", "rank", "ticker", "monthly_return", format_percent(F.col("monthly_return")).alias("shown"),
                         format_date(last.scalar()).alias("up_to"))


def momentum_backtest(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Whether a month's top gainers and losers beat the market in the month that followed."""
    return P.momentum_backtest(P.monthly_returns(inputs.panel(spark, tables_dir)), n)


def range_rollup(spark: SparkSession, tables_dir: str, totals_dir: str | None = None) -> DataFrame:
    """Return and volatility of every ticker over 1 to 60 months up to each month.

    The monthly totals are written to ``totals_dir`` (a new folder), from which ``range_report`` serves any dates.
    """
    return R.look_back(_kept(R.monthly_totals(inputs.panel(spark, tables_dir)), totals_dir or fresh_dir(spark, "monthly-totals")))


def range_report(spark: SparkSession, tables_dir: str, totals_dir: str, start: str, end: str) -> DataFrame:
    """Return and volatility of every ticker between two dates, from the totals that ``range_rollup`` wrote.

    Of the panel, only days of months that the range covers in part are read."""
    return R.span_returns(spark.read.parquet(totals_dir), inputs.panel(spark, tables_dir), start, end)


def tail_risk(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Value at risk and expected shortfall of each sector over the past year, month by month.

    The monthly distributions are written to ``summaries_dir`` (a new folder) and merge for any span of months."""
    months = R.monthly_distributions(inputs.panel(spark, tables_dir))
    return R.tail_risk(_kept(months, summaries_dir or fresh_dir(spark, "monthly-distributions")))


def market_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten common movements behind most of the market's daily returns, and each ticker's part in them."""
    return factors.market_factors(inputs.panel(spark, tables_dir))


def correlation_tree(spark: SparkSession, tables_dir: str, least_dates: int = 250, block_size: int = 1024) -> DataFrame:
    """The strongest return correlations that link all tickers without a circle.

    Only pairs with ``least_dates`` shared dates count; correlations are compared with 8 decimals."""
    def keep(pairs):
        pairs = pairs[(pairs["a"] != pairs["b"]) & (pairs["shared_dates"] >= least_dates) & pairs["correlation"].notna()]
        return strongest_links(pairs.assign(correlation=pairs["correlation"].round(8)))

    pairs = pairwise_correlation(inputs.panel(spark, tables_dir), "ticker", "date", "daily_return",
                                 exact_scale=2, block_size=block_size, keep=keep)
    return spanning_tree(pairs).select(F.col("a").alias("ticker_a"), F.col("b").alias("ticker_b"), "correlation")


# DuckDB statements stating what the reports above return, over the input tables as views.
_MONTHLY_CTE = PANEL_CTE + """,
monthly AS (
  SELECT strftime(date, '%Y-%m') AS month, ticker, coalesce(sum(CAST(daily_return AS DECIMAL(16,4))), 0) AS r
  FROM panel GROUP BY 1, 2)"""
REFERENCE_SQL = {
    "momentum_backtest": "WITH " + _MONTHLY_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY r DESC, ticker) AS best,
         row_number() OVER (PARTITION BY month ORDER BY r, ticker) AS worst FROM monthly),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before, avg(r) AS market FROM monthly GROUP BY 1),
tested AS (
  SELECT m.month, (SELECT avg(now.r) FROM ranked p JOIN monthly now ON now.ticker = p.ticker AND now.month = m.month
                   WHERE p.month = m.before AND p.best <= 5) AS g,
         (SELECT avg(now.r) FROM ranked p JOIN monthly now ON now.ticker = p.ticker AND now.month = m.month
          WHERE p.month = m.before AND p.worst <= 5) AS l, m.market AS a
  FROM months m WHERE m.before IS NOT NULL)
SELECT month, g AS gainers_return, l AS losers_return, a AS market_return,
       coalesce(sum(g) OVER w, 0) AS gainers_total, coalesce(sum(l) OVER w, 0) AS losers_total, sum(a) OVER w AS market_total
FROM tested WINDOW w AS (ORDER BY month)""",
    "range_rollup": "WITH " + PANEL_CTE + """,
numbered AS (SELECT *, year(date) * 12 + month(date) AS number, strftime(date, '%Y-%m') AS month FROM panel),
months AS (SELECT DISTINCT ticker, month, number, min(number) OVER (PARTITION BY ticker) AS first FROM numbered),
periods AS (SELECT unnest([1, 3, 6, 12, 36, 60])::INTEGER AS period)
SELECT m.ticker, m.month, p.period, count(n.daily_return) AS returns, round(coalesce(sum(n.daily_return), 0), 4) AS total_return,
       round(stddev_samp(n.daily_return), 4) AS volatility
FROM months m JOIN periods p ON m.number - p.period + 1 >= m.first
JOIN numbered n ON n.ticker = m.ticker AND n.number BETWEEN m.number - p.period + 1 AND m.number
GROUP BY ALL""",
}
