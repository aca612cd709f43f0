"""Factors, links, spells, tail risk and weighted volatility against plain single-machine versions."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickforge.operators import rollups as R
from tickforge.operators.ewma import ewma_volatility
from tickforge.operators.factors import market_factors
from tickforge.operators.regimes import LEAST_SQUARE, cut_series
from tickforge.operators.spanning_tree import spanning_tree
from tickforge.operators.splits import adjust_for_splits
from tickforge.plans import dashboard, inputs, intraday, trends


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def panel(spark, tables):
    return inputs.panel(spark, tables).checkpoint()


def test_tree_equals_one_over_all_pairs(spark, tables):
    pairs = dashboard.ticker_correlation(spark, tables).where("ticker_a < ticker_b AND shared_dates >= 250 AND correlation IS NOT NULL").toPandas()
    pairs["correlation"] = pairs["correlation"].round(8)
    group, expected = {t: t for t in {*pairs["ticker_a"], *pairs["ticker_b"]}}, set()
    for a, b, r in pairs.sort_values(["correlation", "ticker_a", "ticker_b"], ascending=[False, True, True])[["ticker_a", "ticker_b", "correlation"]].itertuples(index=False):
        if group[a] != group[b]:
            expected.add((a, b, r))
            old = group[b]
            group = {t: group[a] if g == old else g for t, g in group.items()}
    assert {tuple(r) for r in trends.correlation_tree(spark, tables, block_size=8).collect()} == expected
    links = spark.createDataFrame(pairs.rename(columns={"ticker_a": "a", "ticker_b": "b"})[["a", "b", "correlation"]])
    assert {tuple(r) for r in spanning_tree(links, group_links=20).collect()} == expected


def test_factors_equal_an_exact_decomposition(panel):
    wide = panel.select("ticker", "date", "daily_return").toPandas().pivot(index="date", columns="ticker", values="daily_return")
    wide = wide.loc[:, wide.nunique() > 1]
    scores = ((wide - wide.mean()) / wide.std()).fillna(0.0).to_numpy()
    values, vectors = np.linalg.eigh(scores.T @ scores)
    found = market_factors(panel).toPandas().pivot(index="ticker", columns="factor", values=["loading", "share"])
    loadings = found["loading"].loc[wide.columns].to_numpy()
    assert loadings.shape[1] == 10 and (loadings.sum(0) > -1e-9).all()
    assert np.allclose(found["share"].iloc[0], values[::-1][:10] / values.sum(), rtol=1e-3)
    assert np.allclose(loadings.T @ loadings, np.eye(10), atol=1e-3)
    errors = scores.T @ (scores @ loadings) - loadings * values[::-1][:10]
    assert (np.linalg.norm(errors, axis=0) <= 0.02 * values[::-1][:10]).all()


def test_fewer_factors_than_asked_and_none(spark, panel):
    two = panel.where(F.col("ticker").isin(*[r[0] for r in panel.groupBy("ticker").count().orderBy(F.desc("count")).limit(2).select("ticker").collect()]))
    assert market_factors(two).select("factor").distinct().count() == 2
    assert market_factors(panel.limit(0)).count() == 0


@pytest.mark.parametrize("calm", [0.0, 0.5])
def test_spells_have_the_smallest_cost(calm):
    """Against all cuts, with and without stretches so calm that the least variance holds."""
    rng = np.random.default_rng(1)
    for size in (15, 39, 40, 150, 260):
        values = rng.normal(size=size) * np.repeat([calm, 3.0, 1.0, calm, 2.0], size // 5 + 1)[:size]

        def cost(a, b):
            return (b - a) * math.log(max(np.square(values[a:b]).mean(), LEAST_SQUARE)) + 3 * math.log(size)

        best = {0: 0.0}
        for end in range(20, size + 1):
            best[end] = min(best[s] + cost(s, end) for s in best if end - s >= 20)
        cuts = cut_series(values)
        assert cuts[0] == 0 and cuts[-1] == size and (size < 40 or min(np.diff(cuts)) >= 20)
        if size >= 40:
            assert math.isclose(sum(map(cost, cuts[:-1], cuts[1:])), best[size], rel_tol=1e-9)


def test_tail_risk_ranks(spark, tables, panel):
    rows = panel.select("sector", "date", "daily_return").toPandas()
    rows["number"] = [d.year * 12 + d.month for d in rows["date"]]
    groups = {k: g for k, g in rows.groupby(rows["sector"].fillna("-"))}
    # Few bins, so that they hold more than one value; a bin's share of 1/50 is then the error of a rank.
    found = R.tail_risk(R.monthly_distributions(panel, bins=50)).toPandas()
    exact = trends.tail_risk(spark, tables).toPandas()
    assert len(found) == len(rows.drop_duplicates(["sector", "number"]))
    for table, share in ((exact, 0.01), (found, 0.03)):
        for month, sector, n, risk, shortfall in table.itertuples(index=False):
            own = groups[sector or "-"]
            number = int(month[:4]) * 12 + int(month[5:])
            values = np.sort(own["daily_return"][own["number"].between(number - 11, number)].dropna())
            assert n == len(values)
            if n:
                assert (values < risk).sum() <= (0.05 + share) * n and (values <= risk).sum() >= (0.05 - share) * n
                low, high = (values[:math.ceil(x * n)].mean() for x in (max(0.05 - share, 1e-9), 0.05 + share))
                assert low - 1e-9 <= shortfall <= high + 1e-9


def test_any_dates_from_monthly_totals(spark, tables, panel, tmp_path):
    totals = str(tmp_path / "totals")
    trends.range_rollup(spark, tables, totals)
    for start, end in (("2025-01-01", "2025-12-31"), ("2025-02-10", "2025-02-20"), ("2024-11-15", "2025-03-01")):
        plain = panel.where(F.col("date").between(start, end)).groupBy("ticker").agg(
            F.count("daily_return"), F.round(F.coalesce(F.sum("daily_return"), F.lit(0.0)), 4), F.round(F.stddev_samp("daily_return"), 4))
        found = {r[0]: r[1:] for r in trends.range_report(spark, tables, totals, start, end).collect()}
        expected = {r[0]: r[1:] for r in plain.collect()}
        assert found.keys() == expected.keys()
        for ticker, row in expected.items():
            assert all(a == b or math.isclose(a, b, abs_tol=2e-4) for a, b in zip(row, found[ticker]))


@pytest.mark.parametrize("block", ["minute", "hour"])
def test_weighted_volatility_equals_a_loop(spark, block):
    closes = [0.0, None, 10.0, 11.0, 11.0, 0.0, 5.0, 6.0, 6.5, 7.0, 90.0, 80.0]
    start = dt.datetime(2026, 3, 2, 9, 58)
    times = [start + dt.timedelta(seconds=40 * i + (i > 7) * 90_000) for i in range(len(closes))]
    rows = [("A", t, c) for t, c in zip(times, closes) if c is not None] + [("B", start, 1.0)]
    found = ewma_volatility(spark.createDataFrame(rows, "ticker string, time timestamp_ntz, close double"), block=block)
    got = {(r.ticker, r.time): r.volatility for r in found.collect()}
    variance = before = None
    for _, time, close in rows[:-1]:
        if before:
            r = close / before - 1
            variance = r * r if variance is None else 0.94 * variance + 0.06 * r * r
        before = close
        value = got["A", time]
        assert value is None if variance is None else math.isclose(value, math.sqrt(variance), rel_tol=1e-9)
    assert got["B", start] is None and len(got) == len(rows)


def test_weighted_volatility_of_stored_minutes(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    bars = intraday.intraday_bars(spark, tables).select("ticker", "time", "bar_return").toPandas().sort_values(["ticker", "time"])
    got = {(r.ticker, r.time): r.volatility for r in intraday.ewma_volatility(spark, tables).collect()}
    assert len(got) == len(bars)
    for ticker, own in bars.groupby("ticker"):
        variance = None
        for time, r in zip(own["time"], own["bar_return"]):
            if not pd.isna(r):
                variance = r * r if variance is None else 0.94 * variance + 0.06 * r * r
            value = got[ticker, time.to_pydatetime()]
            assert value is None if variance is None else math.isclose(value, math.sqrt(variance), rel_tol=1e-6, abs_tol=1e-12)


def test_splits_are_found_and_undone(spark):
    """A made-up 3 to 1 split, a reverse split 1 to 4 and an ordinary fall by a third."""
    closes = [90.0, 91.0, 30.4, 31.0, 124.0, 82.0]
    rows = [("A", dt.date(2026, 1, 1 + i), c, c, c, c, 12.0) for i, c in enumerate(closes)]
    found = adjust_for_splits(spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume double"))
    got = found.orderBy("date").collect()
    assert [r.split for r in got] == [1, 1, 3, 1, 0.25, 1]
    assert got[0].close == pytest.approx(90 / 3 * 4) and got[0].volume == pytest.approx(12 * 3 / 4)
    assert [r.daily_return for r in got][2] == pytest.approx(30.4 * 3 / 91 - 1, abs=1e-8) and got[4].daily_return == 0
    assert got[0].daily_return is None


def test_month_movers(spark, tables):
    monthly = dashboard.monthly_performers(spark, tables).where("month = '2025-03'")
    found = trends.month_movers(spark, tables, month="2025-03").drop("shown", "up_to")
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in monthly.drop("month").select(*found.columns).collect()}
    latest = trends.month_movers(spark, tables).first()
    assert latest.shown == f"{latest.monthly_return:.2f}%" and latest.up_to[:2] == "20"
