"""Exponentially weighted volatility over histories of any length.

The variance follows v = decay * v + (1 - decay) * r * r from bar to bar.  Such a recurrence can be cut
anywhere: a block of bars turns the variance v before it into decay**n * v + b, where n and b depend on
the block alone.  Blocks are therefore computed in parallel and then linked, one short row each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.indicators import simple_return
from tickforge.operators.joins import sized_broadcast
from tickforge.session import stored


def ewma_volatility(bars: DataFrame, decay: float = 0.94, block: str = "hour") -> DataFrame:
    """Current volatility after every bar of ``bars`` (one row per ``ticker`` and ``time``, with ``close``).

    The first return sets the variance; a bar without a return keeps it, and before the first return it is
    NULL.  ``block`` is ``hour`` or ``minute``: bars have whole seconds, so a block is short however long
    the history, and a ticker's number of blocks is bounded by the calendar.
    """
    keys = ["ticker", "_block"]
    rows = bars.select("ticker", "time", "close", F.date_trunc(block, "time").alias("_block"))
    last = rows.groupBy(*keys).agg(F.max_by("close", "time").alias("_last"))
    carried = last.select(*keys, F.lag("_last").over(Window.partitionBy("ticker").orderBy("_block")).alias("_carried"))
    order = Window.partitionBy(*keys).orderBy("time")
    before = F.coalesce(F.lag("close").over(order), F.col("_carried"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    squared = F.col("_return") * F.col("_return")
    rows = (rows.join(sized_broadcast(carried), keys).withColumn("_return", simple_return(F.col("close"), before))
            .withColumn("_n", F.count("_return").over(running))
            # Weights grow with the place in the block and are taken back afterwards.
            .withColumn("_own", F.lit(1 - decay) * F.pow(F.lit(decay), "_n")
                        * F.coalesce(F.sum(squared * F.pow(F.lit(1 / decay), "_n")).over(running), F.lit(0.0)))
            .select(*keys, "time", "_return", "_n", "_own"))
    rows = stored(rows, "weighted-returns")
    blocks = rows.groupBy(*keys).agg(
        F.max("_n").alias("n"), F.max_by("_own", "time").alias("own"),
        F.min_by(squared, F.when(F.col("_return").isNotNull(), F.col("time"))).alias("first"))

    def link(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("_block", ignore_index=True)
        enters, variance = np.full(len(found), np.nan), np.nan
        begun = found["n"].cumsum() > found["n"]                 # a return came before this block
        for i, (n, own, first) in enumerate(zip(found["n"], found["own"], found["first"])):
            if np.isnan(variance) and n:
                variance = first                                 # as if the first return had been there before
            enters[i] = variance
            variance = decay ** n * variance + own
        return found[["ticker", "_block"]].assign(enters=enters, begun=begun)

    linked = blocks.groupBy("ticker").applyInPandas(link, "ticker string, _block timestamp, enters double, begun boolean")
    begun = F.col("begun") | (F.col("_n") > 0)
    variance = F.pow(F.lit(decay), "_n") * F.col("enters") + F.col("_own")
    return rows.join(sized_broadcast(linked), keys).select("ticker", "time", F.when(begun, F.sqrt(variance)).alias("volatility"))
