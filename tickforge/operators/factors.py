"""Common factors of many series: the leading eigenvectors of their correlation sums.

With more tickers than dates the large matrix of tickers is never formed.  A block Krylov iteration works on
vectors over the dates, whose number the calendar bounds; every step is one pass over the stored series, in which
each task multiplies its tickers' scores and sums per date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.panel import _keys
from tickforge.session import stored


def score_blocks(batches: Iterator[pd.DataFrame], dates: np.ndarray, rows: int = 256):
    """Tickers with their standardised returns, a row per ticker and a column per date, 0 where a return is missing."""
    for batch in batches:
        for begin in range(0, len(batch), rows):
            part = batch.iloc[begin:begin + rows]
            scores = np.zeros((len(part), len(dates)))
            for row, days, values in zip(scores, part["days"], part["values"]):
                row[np.searchsorted(dates, days)] = (values - values.mean()) / values.std(ddof=1)
            yield part["ticker"], scores


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``block`` adds to the span of ``basis``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-9]
    return block


def market_factors(panel: DataFrame, count: int = 10, tolerance: float = 0.003, passes: int = 60) -> DataFrame:
    """The ``count`` strongest factors of the tickers' daily returns: ``factor``, ``ticker``, ``loading``, ``share``.

    Returns are standardised per ticker; tickers with fewer than two or only equal returns are left out.  A factor's
    loadings have length 1 and a sum of 0 or more; ``share`` is its part of all variation.  The iteration ends when
    every factor's error is below ``tolerance`` of its eigenvalue.
    """
    spark = panel.sparkSession
    entry = F.when(F.col("daily_return").isNotNull(), F.struct(F.unix_date("date").alias("day"), "daily_return"))
    series = stored(panel.groupBy(*_keys(panel)).agg(F.sort_array(F.collect_list(entry)).alias("s"))
                    .select("ticker", F.col("s.day").alias("days"), F.col("s.daily_return").alias("values"))
                    .where("array_min(values) < array_max(values)"), "return-series")
    dates = np.array([r[0] for r in series.select(F.explode("days").alias("d")).distinct().orderBy("d").collect()])
    total = series.agg(F.sum(F.size("values") - 1)).first()[0]
    schema = "factor int, ticker string, loading double, share double"
    if not total:
        return spark.createDataFrame([], schema)

    def multiplied(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores' products over dates times ``block``, and the sum of all tickers' scores."""
        names = [f"c{i}" for i in range(block.shape[1] + 1)]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((len(dates), len(names)))
            for _, scores in score_blocks(batches, dates):
                sums += scores.T @ np.hstack([scores @ block, np.ones((len(scores), 1))])
            yield pd.DataFrame(sums, columns=names).assign(row=np.arange(len(dates)))

        parts = series.mapInPandas(run, ", ".join(f"{n} double" for n in names) + ", row int")
        found = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).orderBy("row").toPandas()
        sums = found[names].to_numpy()
        return sums[:, :-1], sums[:, -1]

    basis = images = np.empty((len(dates), 0))
    block = np.random.default_rng(5).normal(size=(len(dates), 2 * count))
    for _ in range(passes):
        block = _new_directions(block, basis)
        if not block.shape[1]:
            break                                                # all directions are known: the result is exact
        image, together = multiplied(block)
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        small = basis.T @ images
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        top = np.argsort(-values)[:count]
        values, vectors = values[top], vectors[:, top]
        errors = np.linalg.norm(images @ vectors - basis @ vectors * values, axis=0)
        if len(top) == count and (errors <= tolerance * np.abs(values)).all():
            break
        block = image
    real = values > 1e-9 * values[0]
    values, over_dates = values[real], (basis @ vectors)[:, real]
    over_dates = over_dates * np.where(together @ over_dates < 0, -1, 1) / np.sqrt(values)

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tickers, scores in score_blocks(batches, dates):
            loadings = scores @ over_dates
            factor = np.tile(np.arange(len(values)), len(loadings))
            yield pd.DataFrame({"factor": factor + 1, "ticker": np.repeat(tickers.to_numpy(), len(values)),
                                "loading": loadings.ravel(), "share": values[factor] / total})

    return series.mapInPandas(load, schema)
