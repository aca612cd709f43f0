"""Per-ticker indicators for histories of any length, such as minute bars.

A window over a whole ticker would put its history into one task.  Bars are numbered per ticker
instead and cut into blocks of equal length; each block also gets the last bars before it, which
is all that returns and moving averages look back on.  Running sums continue from block totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.numeric import finite_or_null
from tickforge.operators.indicators import simple_return
from tickforge.operators.joins import sized_broadcast
from tickforge.session import fresh_dir


def numbered(bars: DataFrame) -> DataFrame:
    """Add ``_pos``, each bar's 0-based place in its ticker's history, by counting days first."""
    days = bars.withColumn("_day", F.to_date("time"))
    earlier = Window.partitionBy("ticker").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (days.groupBy("ticker", "_day").agg(F.count("*").alias("_n"))
              .select("ticker", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("ticker", "_day").orderBy("time")) - 1
    return (days.withColumn("_pos", place).join(starts, ["ticker", "_day"])
            .withColumn("_pos", F.col("_start") + F.col("_pos")).drop("_day", "_start"))


def bar_metrics(bars: DataFrame, block: int = 50_000, ma_windows: tuple[int, ...] = (20, 50)) -> DataFrame:
    """The daily indicators from bar to bar, for ``bars`` with one row per ``ticker`` and ``time``.

    Adds prev_close, bar_return, volatility, cumulative_return and ma<n>, defined as for daily bars.
    """
    back = max(ma_windows)
    if block <= back:
        raise ValueError("a block must be longer than the longest moving average")
    own = F.floor(F.col("_pos") / block)
    blocks = F.when(F.col("_pos") % block >= block - back, F.array(own, own + 1)).otherwise(F.array(own))
    order = Window.partitionBy("ticker", "_block").orderBy("_pos")
    rows = (numbered(bars.select("ticker", "time", "close")).withColumn("_block", F.explode(blocks))
            .withColumn("prev_close", F.lag("close").over(order))
            .withColumns({f"ma{n}": F.when(F.col("_pos") >= n - 1, F.avg("close").over(order.rowsBetween(1 - n, 0)))
                          for n in ma_windows})
            .where(F.col("_block") == own)
            .withColumn("bar_return", simple_return(F.col("close"), F.col("prev_close"))))
    path = os.path.join(fresh_dir(bars.sparkSession, "bar-blocks"), "rows")
    rows.write.parquet(path)
    rows = bars.sparkSession.read.parquet(path)
    earlier = Window.partitionBy("ticker").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("ticker", "_block").agg(F.sum("bar_return").alias("_sum"))
    spread = rows.groupBy("ticker").agg(finite_or_null(F.stddev_samp("bar_return")).alias("volatility"))
    carried = totals.select("ticker", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_before"))
    running = F.sum("bar_return").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_running", running)
            .join(sized_broadcast(carried.join(spread, "ticker")), ["ticker", "_block"])
            .withColumn("cumulative_return", F.when(F.col("bar_return").isNotNull(),
                                                    finite_or_null(F.col("_before") + F.col("_running"))))
            .select("ticker", "time", "close", "prev_close", "bar_return", "volatility", "cumulative_return",
                    *[f"ma{n}" for n in ma_windows]))
