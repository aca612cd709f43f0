"""Each job with a reference statement returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tickforge.plans import bars, dashboard, store, trends
from tests.compare import assert_same_rows, duck

CASES = [(bars, name) for name in sorted(bars.REFERENCE_SQL)] + [
    (dashboard, name) for name in sorted(dashboard.REFERENCE_SQL)] + [
    (store, name) for name in sorted(store.REFERENCE_SQL)] + [
    (trends, name) for name in sorted(trends.REFERENCE_SQL)]

# The reference statements state these jobs for a chosen range or moment.
RANGE = {"start": "2025-01-01", "end": "2025-12-31"}
PARAMETERS = {"yearly_ranking_as_of": {"as_of": "2026-06-30 12:00:00"}}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference(spark, tables, module, name):
    chosen = RANGE if name.startswith("date_range_") else PARAMETERS.get(name, {})
    df = getattr(module, name)(spark, tables, **chosen)
    con = duck(tables)
    rel = con.execute(module.REFERENCE_SQL[name])
    expected = rel.fetchall()
    columns = [d[0] for d in rel.description]
    assert columns == df.columns
    assert_same_rows(df.select(*columns).collect(), expected, columns)
