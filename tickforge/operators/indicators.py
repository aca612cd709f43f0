"""Per-ticker indicators over a daily panel.

Windows count rows, not calendar days, and missing days are never filled in.  All windows share
one partitioning (ticker) and one ordering (date), so Spark sorts each ticker's rows once and
evaluates every indicator in that single pass.  A ticker's partition is bounded by the calendar:
after deduplication there is at most one row per (ticker, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import finite_or_null


def _ordered(key: str, order: str):
    return Window.partitionBy(key).orderBy(order)


def _trailing(key: str, order: str, n: int):
    return _ordered(key, order).rowsBetween(-(n - 1), Window.currentRow)


def _full(key: str):
    return Window.partitionBy(key)


def simple_return(close: Column, prev_close: Column) -> Column:
    """close / prev_close - 1; NULL on a first row, a zero previous close, or beyond a double's range."""
    return finite_or_null(F.try_divide(close, prev_close) - F.lit(1.0))


def bar_metrics(bars: DataFrame, key: str = "ticker", order: str = "date", close: str = "close",
                ma_windows: tuple[int, ...] = (20, 50)) -> DataFrame:
    """Add prev_close, daily_return, volatility, cumulative_return and moving averages.

    * daily_return: close / previous close - 1, NULL on the first row or a zero previous close;
    * volatility: sample standard deviation of all the ticker's returns, later rows included;
    * cumulative_return: running plain sum of returns, NULL where the return is NULL;
    * ma<n>: mean close of the last n rows, NULL while fewer exist.
    """
    w = _ordered(key, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bars.withColumns({"prev_close": F.lag(close).over(w), "_pos": F.row_number().over(w)})
    out = out.withColumn("daily_return", simple_return(F.col(close), F.col("prev_close")))
    cols = {
        "volatility": finite_or_null(F.stddev_samp("daily_return").over(_full(key))),
        "cumulative_return": F.when(F.col("daily_return").isNotNull(),
                                    finite_or_null(F.sum("daily_return").over(running))),
    }
    if ma_windows:
        # Each mean adds up its own rows: a difference of running sums would lose the digits of
        # small prices after a very large one.
        for n in ma_windows:
            cols[f"ma{n}"] = F.when(F.col("_pos") >= n, F.avg(close).over(_trailing(key, order, n)))
    return out.withColumns(cols).drop("_pos")


def rolling_volatility(panel: DataFrame, value: str = "daily_return", n: int = 30,
                       key: str = "ticker", order: str = "date") -> DataFrame:
    """Sample standard deviation of the last n values, NULL unless all n exist and are non-null."""
    w = _trailing(key, order, n)
    return panel.withColumn(
        "rolling_volatility", F.when(F.count(value).over(w) == n, F.stddev_samp(value).over(w)))


def rsi(bars: DataFrame, n: int = 14, close: str = "close", key: str = "ticker",
        order: str = "date") -> DataFrame:
    """Relative strength index from simple n-row means of gains and losses.

    The first rows use shorter windows; a missing change counts as 0 gain and 0 loss.  NULL when
    both means are 0.
    """
    w = _ordered(key, order)
    change = F.col(close) - F.lag(close).over(w)
    gains = bars.withColumns({
        "_gain": F.coalesce(F.greatest(change, F.lit(0.0)), F.lit(0.0)),
        "_loss": F.coalesce(F.greatest(-change, F.lit(0.0)), F.lit(0.0)),
    })
    tw = _trailing(key, order, n)
    g = F.avg("_gain").over(tw)
    lo = F.avg("_loss").over(tw)
    return gains.withColumn("rsi", F.lit(100.0) * F.try_divide(g, g + lo)).drop("_gain", "_loss")
