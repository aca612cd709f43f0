"""The analysis panel and the reports computed from it.

The panel joins the stored ``stocks`` dimension, ``daily_prices`` and ``performance_metrics``
into one row per (ticker, date), with returns in percent.  Both facts are hash-partitioned on
``stock_id`` before their join, so the join needs no further exchange and every per-stock report
downstream (grouped by stock id and ticker) reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.dates import month_key
from tickforge.functions.numeric import round_half_even
from tickforge.operators.joins import sized_broadcast
from tickforge.session import materialize

PANEL_COLUMNS = ("ticker", "name", "sector", "date", "close", "volume", "daily_return",
                 "cumulative_return")
PER_STOCK = ("stock_id", "ticker")


def analysis_panel(stocks: DataFrame, prices: DataFrame, metrics: DataFrame,
                   keep_ids: bool = False) -> DataFrame:
    """Stocks joined to prices on id, then to metrics on (stock_id, date); unmatched rows drop.

    close and volume become doubles, daily_return and cumulative_return the stored fraction
    times 100 (computed exactly in decimal, then read as double).  With ``keep_ids`` the
    ``stock_id`` column is kept for per-stock grouping.
    """
    p = prices.select("stock_id", "date", "close", "volume").repartition("stock_id")
    m = metrics.select("stock_id", "date", "daily_return", "cumulative_return").repartition("stock_id")
    dim = stocks.select(F.col("id").alias("stock_id"), "ticker", "name", "sector")
    joined = p.join(m, ["stock_id", "date"]).join(sized_broadcast(dim), "stock_id")
    cols = [F.col("stock_id")] if keep_ids else []
    cols += [F.col("ticker"), F.col("name"), F.col("sector"), F.col("date"),
             F.col("close").cast("double").alias("close"),
             F.col("volume").cast("double").alias("volume"),
             (F.col("daily_return") * F.lit(100)).cast("double").alias("daily_return"),
             (F.col("cumulative_return") * F.lit(100)).cast("double").alias("cumulative_return")]
    return joined.select(*cols)


def in_date_range(panel: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= date <= end; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return panel.where(cond)


def _keys(panel: DataFrame) -> list[str]:
    return [c for c in PER_STOCK if c in panel.columns]


def exact_percent(value: str) -> Column:
    """A stored return in percent as the decimal that it stands for (at most 4 places), so that sums
    do not depend on the order of rows and equal groups tie."""
    return F.col(value).cast("decimal(16,4)")


def exact_mean(value: str) -> Column:
    """Mean of a decimal column, the same double for equal means of groups of different sizes."""
    return (F.sum(value).cast("decimal(22,4)") / F.count(value)).cast("double")


def latest_non_null(value: str, order: str = "date") -> Column:
    """The value on the latest ``order`` where it is non-null (NULL when there is none)."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def latest_cumulative_return(panel: DataFrame) -> DataFrame:
    """Per ticker: the cumulative return on its latest date that has one."""
    return (panel.groupBy(*_keys(panel))
            .agg(latest_non_null("cumulative_return").alias("total_return"))
            .select("ticker", "total_return"))


def ticker_volatility(panel: DataFrame) -> DataFrame:
    """Per ticker: sample standard deviation of its non-null daily returns."""
    return (panel.groupBy(*_keys(panel))
            .agg(F.stddev_samp("daily_return").alias("volatility"))
            .select("ticker", "volatility"))


def market_overview(panel: DataFrame) -> DataFrame:
    """One row: mean daily return over all rows, and the percent of tickers green (> 0) and
    red (<= 0).  A ticker without a total return is neither but counts in the denominator.

    One per-ticker aggregate carries both the partial sums of returns and the total return, so
    the panel is shuffled once; the mean is the ratio of summed sums to summed counts.
    """
    per_ticker = panel.groupBy(*_keys(panel)).agg(
        F.sum("daily_return").alias("s"), F.count("daily_return").alias("c"),
        latest_non_null("cumulative_return").alias("total_return"))
    tickers = F.count(F.lit(1))
    return per_ticker.agg(
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_daily_return"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("total_return") > 0), tickers).alias("green_pct"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("total_return") <= 0), tickers).alias("red_pct"))


def market_sentiment(overview: DataFrame) -> DataFrame:
    """The green and red shares as two labelled rows."""
    return overview.select(F.inline(F.array(
        F.struct(F.lit("Green Stocks").alias("category"), F.col("green_pct").alias("percentage")),
        F.struct(F.lit("Red Stocks").alias("category"), F.col("red_pct").alias("percentage")))))


def sector_returns(panel: DataFrame) -> DataFrame:
    """Mean daily return per sector over all of its rows (a NULL sector is its own group)."""
    return panel.groupBy("sector").agg(F.avg("daily_return").alias("avg_daily_return"))


def sector_daily_returns(panel: DataFrame) -> DataFrame:
    """Equal-weighted mean daily return per (date, sector)."""
    return panel.groupBy("date", "sector").agg(F.avg("daily_return").alias("avg_daily_return"))


def monthly_returns(panel: DataFrame) -> DataFrame:
    """Per (month, ticker): plain sum of daily returns, 0 when all are NULL.

    Stored returns have at most 4 decimals and are summed exactly, so equal months tie."""
    keys = _keys(panel)
    return (panel.withColumn("month", month_key(F.col("date")))
            .groupBy(*keys, "month")
            .agg(F.coalesce(F.sum(exact_percent("daily_return")).cast("double"), F.lit(0.0)).alias("monthly_return"))
            .select("month", "ticker", "monthly_return"))


def month_slice(monthly: DataFrame, month: str) -> DataFrame:
    """The rows of one month (``yyyy-MM``) of a monthly result; the filter reaches the scan."""
    return monthly.where(F.col("month") == F.lit(month))


def monthly_performers(monthly: DataFrame, n: int = 5) -> DataFrame:
    """Top n gainers and bottom n losers of each month, ranked from 1, ties by ticker.

    The monthly table is materialised once; each side then keeps its n rows per month with a
    partial limit before the shuffle on the month (WindowGroupLimit), so only n rows per month
    and partition move.
    """
    monthly = materialize(monthly)
    def side(name: str, order: Column) -> DataFrame:
        w = Window.partitionBy("month").orderBy(order, F.col("ticker"))
        return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                .select("month", F.lit(name).alias("side"), "rank", "ticker", "monthly_return"))
    return (side("gainers", F.col("monthly_return").desc_nulls_last())
            .unionByName(side("losers", F.col("monthly_return").asc_nulls_last())))


def momentum_backtest(monthly: DataFrame, n: int = 5) -> DataFrame:
    """How the gainers and losers of each month did in the next month with rows, beside the whole market.

    Plain means of monthly returns, and their running sums over the months.  Only the performers, ``n`` a side and month,
    are joined to the monthly table; the month-by-month steps work on one row per month.
    """
    monthly = materialize(monthly)
    market = monthly.groupBy("month").agg(F.avg("monthly_return").alias("market_return"))
    months = market.select(F.lag("month").over(Window.orderBy("month")).alias("before"), "month", "market_return")
    picked = monthly_performers(monthly, n).select(F.col("month").alias("before"), "side", "ticker")
    followed = (picked.join(F.broadcast(months.select("before", "month")), "before")
                .join(monthly, ["month", "ticker"]).groupBy("month")
                .agg(*[F.avg(F.when(F.col("side") == side, F.col("monthly_return"))).alias(f"{side}_return")
                       for side in ("gainers", "losers")]))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = ("gainers", "losers", "market")
    return months.where("before IS NOT NULL").join(followed, "month", "left").select(
        "month", *[f"{k}_return" for k in kinds],
        *[F.coalesce(F.sum(f"{k}_return").over(so_far), F.lit(0.0)).alias(f"{k}_total") for k in kinds])


def sector_rotation(panel: DataFrame) -> DataFrame:
    """Each month's sectors ranked by equal-weighted monthly return.

    A sector's monthly return is the mean of its tickers' monthly returns (plain sums of daily
    returns), so every ticker weighs the same; ``tickers`` counts them.  Ranked from 1, highest
    first, NULL last, ties by sector; a NULL sector is a group of its own.
    """
    keys = _keys(panel)
    per_ticker = (panel.withColumn("month", month_key(F.col("date")))
                  .groupBy(*keys, "month")
                  .agg(F.coalesce(F.sum(exact_percent("daily_return")), F.lit(0)).alias("r"),
                       F.first("sector").alias("sector")))
    sectors = (per_ticker.groupBy("month", "sector")
               .agg(exact_mean("r").alias("monthly_return"), F.count(F.lit(1)).alias("tickers")))
    w = Window.partitionBy("month").orderBy(F.col("monthly_return").desc_nulls_last(),
                                            F.col("sector").asc_nulls_last())
    return sectors.withColumn("rank", F.row_number().over(w)).select(
        "month", "rank", "sector", "monthly_return", "tickers")


def panel_extent(panel: DataFrame) -> DataFrame:
    """First and last date, number of rows and number of distinct months."""
    return panel.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct(month_key(F.col("date"))).alias("months"))


def summary_stats(panel: DataFrame) -> DataFrame:
    """Per ticker: average price, average daily return, volatility, total return and average
    volume, each rounded to 4 decimals with ties to even."""
    stats = panel.groupBy(*_keys(panel)).agg(
        F.avg("close").alias("avg_price"),
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("volatility"),
        latest_non_null("cumulative_return").alias("total_return"),
        F.avg("volume").alias("avg_volume"))
    values = ("avg_price", "avg_daily_return", "volatility", "total_return", "avg_volume")
    return stats.select("ticker", *[round_half_even(F.col(c)).alias(c) for c in values])


def top_n(df: DataFrame, value: str, n: int = 10, descending: bool = True,
          tie: str = "ticker", rank_on: Column | None = None) -> DataFrame:
    """The n rows with the highest (or lowest) value, NULL last, ties broken by ``tie``, with a
    1-based ``rank``.  ``rank_on`` replaces the value as the sort key (for example a rounded
    value).  Runs as one top-k (TakeOrderedAndProject); only n rows reach the final ranking."""
    keyed = df.withColumn("_key", rank_on if rank_on is not None else F.col(value))
    key = F.col("_key").desc_nulls_last() if descending else F.col("_key").asc_nulls_last()
    top = keyed.orderBy(key, F.col(tie)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col(tie)))).drop("_key")


def top_volatile(panel: DataFrame, n: int = 10) -> DataFrame:
    """The n most volatile tickers, compared on volatility rounded to 6 decimals."""
    vol = ticker_volatility(panel)
    return top_n(vol, "volatility", n, rank_on=F.round(F.col("volatility"), 6)).select(
        "rank", "ticker", "volatility")


def best_and_worst(totals: DataFrame, n: int = 10, value: str = "total_return") -> DataFrame:
    """The n highest ('best') and n lowest ('worst') rows of ``totals``.

    ``totals`` (one row per ticker) is materialised once and both top-k read it.
    """
    totals = materialize(totals)
    best = top_n(totals, value, n, descending=True).select(F.lit("best").alias("side"), "rank", "ticker", value)
    worst = top_n(totals, value, n, descending=False).select(F.lit("worst").alias("side"), "rank", "ticker", value)
    return best.unionByName(worst)


def trailing_year_as_of(panel: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Rows whose date, taken as midnight, is at or after ``as_of`` minus ``days`` days."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    return panel.where(F.col("date").cast("timestamp_ntz") >= cutoff)


def yearly_ranking(panel: DataFrame, n: int = 10, days: int = 365) -> DataFrame:
    """Best and worst n by cumulative return since the first bar, over the ``days`` days up to the panel's
    latest date.

    The panel is reduced to one row per ticker first, which tells both the latest date and, as only
    each ticker's last return counts, whether that return lies in the year.
    """
    returned = F.max(F.when(F.col("cumulative_return").isNotNull(), F.col("date")))
    tickers = materialize(panel.groupBy(*_keys(panel)).agg(
        F.max("date").alias("_last"), returned.alias("_returned"), latest_non_null("cumulative_return").alias("_total")))
    cutoff = F.date_sub(tickers.agg(F.max("_last")).scalar(), days)
    return best_and_worst(tickers.where(F.col("_last") >= cutoff).select(
        "ticker", F.when(F.col("_returned") >= cutoff, F.col("_total")).alias("total_return")), n)


def yearly_ranking_as_of(panel: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Best and worst n over the year before ``as_of`` (later rows stay)."""
    return best_and_worst(latest_cumulative_return(trailing_year_as_of(panel, as_of)), n)


def top_performer_series(panel: DataFrame, n: int = 10) -> DataFrame:
    """Panel rows of the n top performers.

    The n keys are found first; as plain values they reach the scans of both facts, which then skip the
    files of other stocks, instead of a second join of the whole panel."""
    keys = _keys(panel)
    totals = panel.groupBy(*keys).agg(latest_non_null("cumulative_return").alias("total_return"))
    top = [r[0] for r in top_n(totals, "total_return", n).select(keys[0]).collect()]
    return panel.where(F.col(keys[0]).isin(top)).select("ticker", "date", "daily_return", "cumulative_return")


def risk_report(panel: DataFrame) -> DataFrame:
    """Per ticker: beta against the equal-weighted market, and the deepest fall from an earlier high.

    The market's series has one row per date, so it is joined as a small table.  NULL beta: fewer
    than two returns, or a market that did not move on those dates.
    """
    keys = _keys(panel)
    market = (panel.select("date", exact_percent("daily_return").alias("_return"))
              .groupBy("date").agg(exact_mean("_return").alias("_market")))
    peak = F.max("close").over(Window.partitionBy(*keys).orderBy("date"))
    fall = F.when(peak > 0, F.round(F.lit(100.0) * (F.lit(1.0) - F.col("close") / peak), 6))
    rows = panel.withColumn("_fall", fall).join(sized_broadcast(market), "date")
    moved = F.when(F.col("daily_return").isNotNull(), F.col("_market"))
    deepest = F.max(F.when(F.col("_fall").isNotNull(), F.struct("_fall", (-F.unix_date("date")).alias("_day"))))
    found = rows.groupBy(*keys).agg(
        F.when(F.min(moved) < F.max(moved), F.covar_pop("daily_return", moved) / F.var_pop(moved)).alias("beta"),
        deepest.alias("_deepest"))
    return found.select("ticker", "beta", F.col("_deepest._fall").alias("max_drawdown"),
                        F.date_from_unix_date(-F.col("_deepest._day")).alias("trough_date"))


def ticker_report(panel: DataFrame) -> DataFrame:
    """Per ticker: sector, latest date with its close, volatility and total return (percent)."""
    returned = F.col("cumulative_return").isNotNull()
    return panel.groupBy(*_keys(panel)).agg(
        F.first("sector").alias("sector"), F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"),
        F.stddev_samp("daily_return").alias("volatility"),
        F.max_by("cumulative_return", F.when(returned, F.col("date"))).alias("total_return"),
    ).select("ticker", "sector", "last_date", "last_close", "volatility", "total_return")
