"""Reports as they stood at an earlier time, from records that carry their delivery time.

Every version of a bar is valid from the month that delivered it until a later month delivers
another.  Versions are reduced to one per bar and month before the shuffle; each ticker's months are
then replayed in order.  A ticker's bars and months are both bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.dates import month_key
from tickforge.operators import validation as V

KNOWN_SCHEMA = "month string, ticker string, bars bigint, last_date date, known_return double, final_return double"


def running_return(closes: np.ndarray) -> np.ndarray:
    """Plain sum of returns up to each bar; NaN until the first bar that has one."""
    with np.errstate(all="ignore"):
        returns = np.append(np.nan, closes[1:] / closes[:-1] - 1)[:len(closes)]
    has = np.isfinite(returns)
    return np.where(np.cumsum(has) > 0, np.cumsum(np.where(has, returns, 0.0)), np.nan)


def returns_as_known(records: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each ticker's total return at the end of every month in which records were delivered.

    One row per such month and ticker with a known bar: the number of known bars, the latest of their
    dates, the total return over them, and the total return that all records now give up to that date
    (both as fractions, NULL without a return).  Later deliveries never change an earlier month's known values.
    """
    delivered = month_key(F.to_date("file_modified"))
    # One short text per month of deliveries.
    months = np.array(sorted(r[0] for r in records.select(delivered).distinct().collect()), dtype=object)
    version = F.struct("file_modified", "source_file", "record_index")
    versions = (V.mapped_records(records, sectors, with_labels=False)
                .groupBy("ticker", "date", delivered.alias("month")).agg(F.max_by("close", version).alias("close"))
                .select("ticker", F.unix_date("date").alias("day"), "month", "close"))

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        days, place = np.unique(rows["day"].to_numpy(), return_inverse=True)
        arrived = np.searchsorted(months, rows["month"].to_numpy(object))
        close = rows["close"].to_numpy(float)
        closes, known, out = np.zeros(len(days)), np.zeros(len(days), bool), []
        for at in range(arrived.min(), len(months)):
            new = np.flatnonzero(arrived == at)
            if len(new):
                closes[place[new]], known[place[new]] = close[new], True
                bars = np.flatnonzero(known)
                total = running_return(closes[bars])[-1]
            out.append((months[at], len(bars), bars[-1], total))
        month, count, last, total = zip(*out)
        last = list(last)
        return pd.DataFrame({
            "month": month, "ticker": rows["ticker"].iloc[0], "bars": count,
            "last_date": days[last].astype("datetime64[D]").astype(object), "known_return": total,
            "final_return": running_return(closes)[last]})

    found = versions.groupBy("ticker").applyInPandas(replay, KNOWN_SCHEMA)
    return found.select("month", "ticker", "bars", "last_date",
                        *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("known_return", "final_return")])
