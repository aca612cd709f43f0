"""Dashboard reports over the stored panel (stocks, daily_prices, performance_metrics).

Returns are in percent.  Reports that take ``start`` and ``end`` restrict the panel to that
inclusive date range; the overview and yearly rankings always see the whole panel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.operators import panel as P
from tickforge.operators.correlation import pairwise_correlation
from tickforge.operators.indicators import rolling_volatility as rolling_vol
from tickforge.plans import inputs


def analysis_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.panel(spark, tables_dir, keep_ids=False)


def ticker_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ticker_volatility(inputs.panel(spark, tables_dir))


def top_volatile(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return P.top_volatile(inputs.panel(spark, tables_dir), n)


def latest_cumulative_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_cumulative_return(inputs.panel(spark, tables_dir))


def top_performers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    totals = P.latest_cumulative_return(inputs.panel(spark, tables_dir))
    return P.top_n(totals, "total_return", n).select("rank", "ticker", "total_return")


def worst_performers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    totals = P.latest_cumulative_return(inputs.panel(spark, tables_dir))
    return P.top_n(totals, "total_return", n, descending=False).select("rank", "ticker", "total_return")


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.market_overview(inputs.panel(spark, tables_dir))


def market_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.market_sentiment(P.market_overview(inputs.panel(spark, tables_dir)))


def sector_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sector_returns(inputs.panel(spark, tables_dir))


def sector_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sector_daily_returns(inputs.panel(spark, tables_dir))


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.monthly_returns(inputs.panel(spark, tables_dir))


def monthly_performers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return P.monthly_performers(P.monthly_returns(inputs.panel(spark, tables_dir)), n)


def sector_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ranking of sectors by the equal-weighted return of their tickers."""
    return P.sector_rotation(inputs.panel(spark, tables_dir))


def panel_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.panel_extent(inputs.panel(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.summary_stats(inputs.panel(spark, tables_dir))


def date_range_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return P.summary_stats(P.in_date_range(inputs.panel(spark, tables_dir), start, end))


def date_range_top_volatile(spark: SparkSession, tables_dir: str, start=None, end=None, n: int = 10) -> DataFrame:
    return P.top_volatile(P.in_date_range(inputs.panel(spark, tables_dir), start, end), n)


def date_range_sector_returns(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return P.sector_returns(P.in_date_range(inputs.panel(spark, tables_dir), start, end))


def yearly_ranking(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return P.yearly_ranking(inputs.panel(spark, tables_dir), n)


def yearly_ranking_as_of(spark: SparkSession, tables_dir: str, as_of=None, n: int = 10) -> DataFrame:
    """The ranking over the year before ``as_of`` (the current time unless given)."""
    return P.yearly_ranking_as_of(inputs.panel(spark, tables_dir), as_of or datetime.now(), n)


def top_performer_series(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return P.top_performer_series(inputs.panel(spark, tables_dir), n)


def rolling_volatility(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    panel = inputs.panel(spark, tables_dir)
    return rolling_vol(panel, "daily_return", n, key="stock_id").select(
        "ticker", "date", "rolling_volatility")


def _ticker_pairs(panel: DataFrame, **kwargs) -> DataFrame:
    # Stored returns have 4 decimals as fractions, so at most 2 in percent: exact fixed point.
    pairs = pairwise_correlation(panel, "ticker", "date", "daily_return", exact_scale=2, **kwargs)
    return pairs.select(F.col("a").alias("ticker_a"), F.col("b").alias("ticker_b"),
                        "shared_dates", "correlation")


def ticker_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ticker_pairs(inputs.panel(spark, tables_dir))


def date_range_ticker_correlation(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return _ticker_pairs(P.in_date_range(inputs.panel(spark, tables_dir), start, end))


def approx_ticker_correlation(spark: SparkSession, tables_dir: str, block_size: int = 1024) -> DataFrame:
    """All-pairs correlation with floating-point sums instead of exact fixed-point ones.

    Sums are in double precision: large returns outside a pair's shared dates do not disturb it.
    """
    panel = inputs.panel(spark, tables_dir)
    pairs = pairwise_correlation(panel, "ticker", "date", "daily_return", block_size=block_size)
    return pairs.select(F.col("a").alias("ticker_a"), F.col("b").alias("ticker_b"), "correlation")


def _sector_pairs(daily: DataFrame) -> DataFrame:
    # A NULL sector is a series of its own that sorts after all others: key the series by a
    # flag character followed by the label, then restore the label.
    keyed = daily.withColumn("_k", F.when(F.col("sector").isNull(), F.lit("1"))
                             .otherwise(F.concat(F.lit("0"), F.col("sector"))))
    pairs = pairwise_correlation(keyed, "_k", "date", "avg_daily_return")

    def label(c):
        return F.when(F.col(c).startswith("0"), F.expr(f"substr({c}, 2)"))

    return pairs.select(label("a").alias("sector_a"), label("b").alias("sector_b"),
                        "shared_dates", "correlation")


def sector_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sector_pairs(P.sector_daily_returns(inputs.panel(spark, tables_dir)))


def returns_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date by ticker matrix of daily returns (percent): one row per date with a map from ticker to
    return, so that any number of tickers fits."""
    panel = inputs.panel(spark, tables_dir)
    entries = F.sort_array(F.collect_list(F.struct("ticker", "daily_return")))
    return panel.groupBy("date").agg(F.map_from_entries(entries).alias("returns")).orderBy("date")


def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each stored ticker moves with the market, and its deepest fall."""
    return P.risk_report(inputs.panel(spark, tables_dir))


def sector_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date by sector matrix of equal-weighted daily returns; a NULL sector becomes column "null"."""
    daily = P.sector_daily_returns(inputs.panel(spark, tables_dir))
    return daily.groupBy("date").pivot("sector").agg(F.first("avg_daily_return")).orderBy("date")


def dashboard_reports(panel: DataFrame, start=None, end=None, n: int = 10) -> dict[str, DataFrame]:
    """Every table the dashboard page shows.  The overview and the yearly ranking see the whole
    panel; the other reports see the rows within [start, end]."""
    ranged = P.in_date_range(panel, start, end)
    totals = P.latest_cumulative_return(ranged)
    daily = P.sector_daily_returns(ranged)
    overview = P.market_overview(panel)
    return {
        "market_overview": overview,
        "market_sentiment": P.market_sentiment(overview),
        "yearly_ranking": P.yearly_ranking(panel, n),
        "top_volatile": P.top_volatile(ranged, n),
        "top_performers": P.top_n(totals, "total_return", n).select("rank", "ticker", "total_return"),
        "top_performer_series": P.top_performer_series(ranged, n),
        "sector_returns": P.sector_returns(ranged),
        "ticker_correlation": _ticker_pairs(ranged),
        "sector_correlation": _sector_pairs(daily),
        "monthly_performers": P.monthly_performers(P.monthly_returns(ranged)),
        "summary_stats": P.summary_stats(ranged),
    }


def market_report(spark: SparkSession, tables_dir: str, start=None, end=None,
                  out_dir: str | None = None) -> DataFrame:
    """The whole dashboard as one batch job.

    The panel is built once and written to the run folder, so every report reads the same
    materialised rows instead of repeating the three-table join.  Each report is written as a
    Parquet table under ``out_dir`` (a new folder; a fresh one by default); the result lists
    them: report, rows, path.
    """
    import os

    from tickforge.session import fresh_dir
    out_dir = out_dir or fresh_dir(spark, "market-report")
    panel_path = os.path.join(out_dir, "_panel")
    inputs.panel(spark, tables_dir).write.parquet(panel_path)
    panel = spark.read.parquet(panel_path)
    listing = []
    for name, report in dashboard_reports(panel, start, end).items():
        path = os.path.join(out_dir, name)
        report.write.parquet(path)
        listing.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(listing, "report string, rows bigint, path string")


# DuckDB statements stating what the reports above return, over the input tables as views.
PANEL_CTE = """
panel AS (
  SELECT s.ticker, s.name, s.sector, p.date, CAST(p.close AS DOUBLE) AS close,
         CAST(p.volume AS DOUBLE) AS volume,
         CAST(m.daily_return * 100 AS DOUBLE) AS daily_return,
         CAST(m.cumulative_return * 100 AS DOUBLE) AS cumulative_return
  FROM stock_store s JOIN price_store p ON s.id = p.stock_id
  JOIN metric_store m ON p.stock_id = m.stock_id AND p.date = m.date
),
totals AS (
  SELECT ticker, arg_max(cumulative_return, date) FILTER (WHERE cumulative_return IS NOT NULL)
           AS total_return
  FROM panel GROUP BY ticker
)"""
RANGED_CTE = PANEL_CTE + """,
ranged AS (SELECT * FROM panel WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')"""


def _ranked(source: str, value: str, order: str, n: int = 10) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {order}, ticker) AS INTEGER) AS rank, ticker, {value}
FROM {source} QUALIFY rank <= {n}"""


def _summary(source: str) -> str:
    return f"""SELECT ticker,
  round_even(avg(close), 4) AS avg_price, round_even(avg(daily_return), 4) AS avg_daily_return,
  round_even(stddev_samp(daily_return), 4) AS volatility,
  round_even(arg_max(cumulative_return, date) FILTER (WHERE cumulative_return IS NOT NULL), 4) AS total_return,
  round_even(avg(volume), 4) AS avg_volume
FROM {source} GROUP BY ticker"""


def _yearly(cutoff_filter: str) -> str:
    return "WITH " + PANEL_CTE + f""",
kept AS (SELECT * FROM panel WHERE {cutoff_filter}),
kept_totals AS (
  SELECT ticker, arg_max(cumulative_return, date) FILTER (WHERE cumulative_return IS NOT NULL) AS total_return
  FROM kept GROUP BY ticker
),
best AS ({_ranked('kept_totals', 'total_return', 'total_return DESC NULLS LAST')}),
worst AS ({_ranked('kept_totals', 'total_return', 'total_return ASC NULLS LAST')})
SELECT 'best' AS side, rank, ticker, total_return FROM best
UNION ALL SELECT 'worst', rank, ticker, total_return FROM worst"""


_VOL = "(SELECT ticker, stddev_samp(daily_return) AS volatility FROM {src} GROUP BY ticker)"


def _pairs_sql(source: str, key: str, value: str, a: str, b: str, index: str = "date") -> str:
    """Pearson correlation of every pair of series in ``source`` over their shared ``index``
    values, by a self-join (the obvious formulation, fine for checking small tables)."""
    return f"""keys AS (SELECT DISTINCT {key} AS k FROM {source}),
pairs AS (SELECT x.k AS {a}, y.k AS {b} FROM keys x JOIN keys y ON x.k <= y.k),
joined AS (
  SELECT x.{key} AS {a}, y.{key} AS {b}, x.{value} AS rx, y.{value} AS ry
  FROM {source} x JOIN {source} y ON x.{index} = y.{index} AND x.{key} <= y.{key}
  WHERE x.{value} IS NOT NULL AND y.{value} IS NOT NULL),
stats AS (SELECT {a}, {b}, count(*) AS n, avg(rx) AS mx, avg(ry) AS my FROM joined GROUP BY 1, 2),
sums AS (
  SELECT j.{a}, j.{b}, s.n, sum((rx - mx) * (ry - my)) AS sxy,
         sum((rx - mx) * (rx - mx)) AS sxx, sum((ry - my) * (ry - my)) AS syy,
         min(rx) = max(rx) AS flat_a, min(ry) = max(ry) AS flat_b
  FROM joined j JOIN stats s USING ({a}, {b}) GROUP BY 1, 2, 3)
SELECT p.{a}, p.{b}, coalesce(s.n, 0) AS shared_dates,
       CASE WHEN s.n >= 2 AND NOT s.flat_a AND NOT s.flat_b
            THEN greatest(-1.0, least(1.0, s.sxy / sqrt(s.sxx * s.syy))) END AS correlation
FROM pairs p LEFT JOIN sums s USING ({a}, {b})"""

REFERENCE_SQL = {
    "analysis_panel": "WITH " + PANEL_CTE + "\nSELECT * FROM panel",
    "ticker_volatility": "WITH " + PANEL_CTE + "\nSELECT * FROM " + _VOL.format(src="panel"),
    "top_volatile": "WITH " + PANEL_CTE + "\n" + _ranked(
        _VOL.format(src="panel"), "volatility", "round(volatility, 6) DESC NULLS LAST"),
    "latest_cumulative_return": "WITH " + PANEL_CTE + "\nSELECT * FROM totals",
    "top_performers": "WITH " + PANEL_CTE + "\n" + _ranked("totals", "total_return",
                                                         "total_return DESC NULLS LAST"),
    "worst_performers": "WITH " + PANEL_CTE + "\n" + _ranked("totals", "total_return",
                                                           "total_return ASC NULLS LAST"),
    "market_overview": "WITH " + PANEL_CTE + """
SELECT (SELECT avg(daily_return) FROM panel) AS avg_daily_return,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE total_return > 0) / count(*) END AS green_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE total_return <= 0) / count(*) END AS red_pct
FROM totals""",
    "market_sentiment": "WITH " + PANEL_CTE + """,
shares AS (
  SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE total_return > 0) / count(*) END AS g,
         CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE total_return <= 0) / count(*) END AS r
  FROM totals)
SELECT 'Green Stocks' AS category, g AS percentage FROM shares
UNION ALL SELECT 'Red Stocks', r FROM shares""",
    "sector_returns": "WITH " + PANEL_CTE + """
SELECT sector, avg(daily_return) AS avg_daily_return FROM panel GROUP BY sector""",
    "sector_daily_returns": "WITH " + PANEL_CTE + """
SELECT date, sector, avg(daily_return) AS avg_daily_return FROM panel GROUP BY date, sector""",
    "monthly_returns": "WITH " + PANEL_CTE + """
SELECT strftime(date, '%Y-%m') AS month, ticker, coalesce(sum(daily_return), 0) AS monthly_return
FROM panel GROUP BY 1, 2""",
    "monthly_performers": "WITH " + PANEL_CTE + """,
monthly AS (
  SELECT strftime(date, '%Y-%m') AS month, ticker, coalesce(sum(daily_return), 0) AS monthly_return
  FROM panel GROUP BY 1, 2)
SELECT month, 'gainers' AS side,
       CAST(row_number() OVER (PARTITION BY month ORDER BY monthly_return DESC, ticker) AS INTEGER) AS rank,
       ticker, monthly_return
FROM monthly QUALIFY rank <= 5
UNION ALL
SELECT month, 'losers',
       CAST(row_number() OVER (PARTITION BY month ORDER BY monthly_return ASC, ticker) AS INTEGER),
       ticker, monthly_return
FROM monthly QUALIFY row_number() OVER (PARTITION BY month ORDER BY monthly_return ASC, ticker) <= 5""",
    "sector_rotation": "WITH " + PANEL_CTE + """,
per_ticker AS (
  SELECT strftime(date, '%Y-%m') AS month, ticker, any_value(sector) AS sector,
         coalesce(sum(CAST(daily_return AS DECIMAL(16,4))), 0) AS r
  FROM panel GROUP BY 1, 2),
sectors AS (
  SELECT month, sector, CAST(sum(r) AS DOUBLE) / count(*) AS monthly_return, count(*) AS tickers FROM per_ticker GROUP BY 1, 2)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY monthly_return DESC NULLS LAST,
                               sector ASC NULLS LAST) AS INTEGER) AS rank,
       sector, monthly_return, tickers
FROM sectors""",
    "panel_extent": "WITH " + PANEL_CTE + """
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
       count(DISTINCT strftime(date, '%Y-%m')) AS months FROM panel""",
    "summary_stats": "WITH " + PANEL_CTE + "\n" + _summary("panel"),
    "date_range_summary": "WITH " + RANGED_CTE + "\n" + _summary("ranged"),
    "date_range_top_volatile": "WITH " + RANGED_CTE + "\n" + _ranked(
        _VOL.format(src="ranged"), "volatility", "round(volatility, 6) DESC NULLS LAST"),
    "date_range_sector_returns": "WITH " + RANGED_CTE + """
SELECT sector, avg(daily_return) AS avg_daily_return FROM ranged GROUP BY sector""",
    "yearly_ranking": _yearly("date >= (SELECT max(date) FROM panel) - INTERVAL 365 DAY"),
    "yearly_ranking_as_of": _yearly(
        "CAST(date AS TIMESTAMP) >= TIMESTAMP '2026-06-30 12:00:00' - INTERVAL 365 DAY"),
    "top_performer_series": "WITH " + PANEL_CTE + """,
top AS (""" + _ranked("totals", "total_return", "total_return DESC NULLS LAST") + """)
SELECT ticker, date, daily_return, cumulative_return FROM panel WHERE ticker IN (SELECT ticker FROM top)""",
    "rolling_volatility": "WITH " + PANEL_CTE + """
SELECT ticker, date,
  CASE WHEN count(daily_return) OVER w = 30 THEN stddev_samp(daily_return) OVER w END AS rolling_volatility
FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""",
    "ticker_correlation": "WITH " + PANEL_CTE + ",\n" + _pairs_sql("panel", "ticker", "daily_return",
                                                                   "ticker_a", "ticker_b"),
    "date_range_ticker_correlation": "WITH " + RANGED_CTE + ",\n" + _pairs_sql(
        "ranged", "ticker", "daily_return", "ticker_a", "ticker_b"),
    "sector_correlation": "WITH " + PANEL_CTE + """,
daily AS (SELECT date, coalesce('0' || sector, '1') AS k, avg(daily_return) AS v FROM panel GROUP BY 1, 2),
labelled AS (WITH """ + _pairs_sql("daily", "k", "v", "a", "b", index="date") + """)
SELECT CASE WHEN a LIKE '0%' THEN substr(a, 2) END AS sector_a,
       CASE WHEN b LIKE '0%' THEN substr(b, 2) END AS sector_b, shared_dates, correlation
FROM labelled""",
}
