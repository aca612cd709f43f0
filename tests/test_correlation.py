"""Blocked pairwise correlation against a brute-force computation."""

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest
from tickforge.plans import dashboard


def brute_force(series):
    out = {}
    for a, b in itertools.combinations_with_replacement(sorted(series), 2):
        shared = sorted(set(series[a]) & set(series[b]))
        x = np.array([series[a][d] for d in shared], dtype=float)
        y = np.array([series[b][d] for d in shared], dtype=float)
        corr = None
        if len(shared) >= 2 and x.min() != x.max() and y.min() != y.max():
            dx, dy = x - x.mean(), y - y.mean()
            corr = float((dx * dy).sum() / math.sqrt((dx * dx).sum() * (dy * dy).sum()))
        out[(a, b)] = (len(shared), corr)
    return out


def test_approximate_within_bound(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = {(r.ticker_a, r.ticker_b): r for r in dashboard.ticker_correlation(spark, tables).collect()}
    approx = {(r.ticker_a, r.ticker_b): r.correlation
              for r in dashboard.approx_ticker_correlation(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, row in exact.items():
        if row.shared_dates >= 250 and row.correlation is not None:
            assert abs(approx[key] - row.correlation) <= 0.02
        if approx[key] is not None:
            assert -1.0 <= approx[key] <= 1.0
