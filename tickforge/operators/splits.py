"""Share splits found from price jumps, and bars adjusted for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.indicators import simple_return


def _whole_ratio(ratio: Column, most: int, tolerance: float) -> Column:
    """The whole number from 2 to ``most`` that ``ratio`` is close to, or NULL."""
    whole = F.round(ratio)
    return F.when(whole.between(2, most) & (F.abs(ratio / whole - 1) <= tolerance), whole)


def adjust_for_splits(bars: DataFrame, most: int = 10, tolerance: float = 0.04) -> DataFrame:
    """Find splits and put all earlier bars on the scale of the latest ones.

    A bar opens after a split of ``s`` to 1 if the previous close is close to ``s`` times its open, and
    after a reverse split (``split`` = 1/s) in the opposite case.  Prices are divided, and volume multiplied, by
    all later splits.  ``daily_return`` comes from the adjusted closes, rounded to 8 decimals.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    before, opened = F.col("_before"), F.col("open")
    split = F.coalesce(_whole_ratio(F.try_divide(before, opened), most, tolerance),
                       F.lit(1.0) / _whole_ratio(F.try_divide(opened, before), most, tolerance), F.lit(1.0))
    found = (bars.withColumn("_before", F.lag("close").over(by_date)).withColumn("split", split)
             .withColumn("_later", F.coalesce(F.product("split").over(later), F.lit(1.0))))
    scale = F.col("_later")
    own_return = simple_return(F.col("close") / scale, before / (scale * F.col("split")))
    return found.select("ticker", "date", "split", *[(F.col(c) / scale).alias(c) for c in ("open", "high", "low", "close")],
                        (F.col("volume") * scale).alias("volume"), F.round(own_return, 8).alias("daily_return"))
