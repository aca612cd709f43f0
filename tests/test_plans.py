"""Physical plans: shared shuffles, top-k without a full sort, no Python outside its two uses."""

import contextlib
import io
import os
import re

import pytest

from tickforge.operators import calendar
from tickforge.plans import bars, dashboard, store


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_indicators_share_one_shuffle_on_ticker(spark, tables):
    clean = plan(bars.clean_bars(spark, tables))
    text = plan(bars.bar_metrics(spark, tables))
    # All indicator windows together add exactly one shuffle to the clean bars.
    assert text.count("Exchange hashpartitioning") == clean.count("Exchange hashpartitioning") + 1
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_rankings_use_top_k(spark, tables):
    assert "TakeOrderedAndProject" in plan(dashboard.top_volatile(spark, tables))
    assert "TakeOrderedAndProject" in plan(bars.sorted_bars(spark, tables))


def test_monthly_performers_limit_before_shuffle(spark, tables):
    text = plan(dashboard.monthly_performers(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_per_stock_reports_reuse_the_panel_partitioning(spark, tables):
    text = plan(dashboard.summary_stats(spark, tables))
    # Two exchanges place both facts on stock_id; the per-stock aggregate adds none.
    assert text.count("Exchange hashpartitioning") == 2


def test_filters_reach_the_scans(spark, tables):
    text = plan(dashboard.date_range_summary(spark, tables, start="2025-01-01"))
    assert text.count("GreaterThanOrEqual(date,2025-01-01)") == 2


@pytest.mark.parametrize("job", ["ticker_correlation", "sector_correlation", "market_overview",
                                 "yearly_ranking", "top_performer_series"])
def test_no_cross_joins(spark, tables, job):
    text = plan(getattr(dashboard, job)(spark, tables))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job, table, scans", [
    (bars.unmapped_tickers, "bar_records", 1), (store.store_integrity, "price_store", 1),
    (store.store_integrity, "metric_store", 1)])
def test_large_tables_are_read_once(spark, tables, job, table, scans):
    assert plan(job(spark, tables)).count(f"{table}.parquet") == scans


def test_calendar_tasks_follow_the_number_of_bars(spark, monkeypatch):
    monkeypatch.setattr(calendar, "ROWS_PER_TASK", 10)
    for rows, tasks in ((40, 4), (400, 40)):
        bars = spark.range(rows).selectExpr("cast(id % 50 AS string) AS ticker", "date_add(date'2020-01-01', cast(id AS int)) AS date")
        assert re.search(rf"hashpartitioning\(ticker#\d+, {tasks}\)", plan(calendar.calendar_table(bars)))
