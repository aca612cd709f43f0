"""Spells of steady volatility: the cheapest way to cut a series of returns, found by dynamic programming."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPELL_SCHEMA = "ticker string, first_date date, last_date date, returns bigint, volatility double"
LEAST_SQUARE = 0.0001


def cut_series(values: np.ndarray, shortest: int = 20, penalty: float = 3.0) -> np.ndarray:
    """Starts of the spells, and the end, of the cut with the smallest total cost.

    A spell of n values costs n * ln(v) + ``penalty`` * ln(N), v being the mean of their squares but at least
    ``LEAST_SQUARE``.  Starts that can no longer be part of the best cut are dropped on the way (never while some
    stretch is so calm that this bound might hold).
    """
    count = len(values)
    if count < 2 * shortest:
        return np.array([0, count])
    sums = np.append(0, np.cumsum(np.square(values.astype(np.longdouble))))
    each = penalty * np.log(count)
    prune = (sums[shortest:] - sums[:-shortest]).min() >= 2 * shortest * LEAST_SQUARE
    best, source = np.full(count + 1, np.inf), np.zeros(count + 1, int)
    best[0] = 0.0
    ends = np.full(count + 1, np.iinfo(int).max)                 # from here on a start is of no use
    starts = np.empty(0, int)
    for at in range(shortest, count + 1):
        if np.isfinite(best[at - shortest]):
            starts = np.append(starts, at - shortest)
        length = at - starts
        mean = np.maximum(((sums[at] - sums[starts]) / length).astype(float), LEAST_SQUARE)
        costs = best[starts] + length * np.log(mean)
        least = costs.argmin()
        best[at], source[at] = costs[least] + each, starts[least]
        if prune:
            spent = starts[costs >= best[at]]
            ends[spent] = np.minimum(ends[spent], at + shortest)
            starts = starts[ends[starts] > at + 1]
    cuts = [count]
    while cuts[-1]:
        cuts.append(source[cuts[-1]])
    return np.array(cuts[::-1])


def volatility_spells(series: DataFrame, shortest: int = 20) -> DataFrame:
    """Cut each ticker's daily returns (``ticker``, ``date``, ``daily_return`` in percent) into spells.

    One row per spell, with its first and last date, its number of returns and its volatility in percent.  A ticker is one task's
    work; the calendar bounds its length.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        values = rows["daily_return"].to_numpy()
        cuts = cut_series(values, shortest)
        squares = [np.square(values[a:b]).mean() for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame({
            "ticker": rows["ticker"].iloc[0], "first_date": rows["date"].to_numpy()[cuts[:-1]], "last_date": rows["date"].to_numpy()[cuts[1:] - 1],
            "returns": np.diff(cuts), "volatility": np.sqrt(np.maximum(squares, LEAST_SQUARE))})

    returns = series.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")
    return returns.groupBy("ticker").applyInPandas(cut, SPELL_SCHEMA)
