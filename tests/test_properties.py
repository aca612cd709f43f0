"""Properties: row order and partitioning do not change results; indicators stay in range."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickforge.operators import indicators as I
from tickforge.operators import validation as V

T0 = dt.datetime(2026, 1, 1)
SCHEMA = ("source_file string, file_modified timestamp_ntz, record_index int, ticker string, "
          "date string, open double, high double, low double, close double, volume bigint, "
          "sector string, company string")

closes = st.lists(st.one_of(st.floats(min_value=0.0, max_value=500.0, allow_nan=False),
                            st.just(0.0)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=closes)
def test_rsi_in_range(spark, values):
    rows = [("T", dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    for r in I.rsi(df).collect():
        assert r.rsi is None or 0.0 <= r.rsi <= 100.0


record = st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 3), st.sampled_from(["AAA", " aaa", "BBB", ""]),
                   st.sampled_from(["2026-01-02", "2026-01-03", "2026-01-02 00:00:00", "bad"]),
                   st.floats(1.0, 100.0), st.integers(0, 2))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=st.lists(record, min_size=1, max_size=25), seed=st.integers(0, 1000))
def test_clean_bars_ignore_order_and_partitioning(spark, recs, seed):
    import random
    rows = [(f, T0 + dt.timedelta(hours=h), i, t, d, c, c, c, c, 10, None, None)
            for f, i, t, d, c, h in recs]
    # One identity is one record: keep the first row of each (file, index).
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[2]) not in seen:
            seen.add((r[0], r[2]))
            unique.append(r)
    shuffled = list(unique)
    random.Random(seed).shuffle(shuffled)
    sectors = spark.createDataFrame([("AAA", "A Co", "X"), ("BBB", "B Co", "Y")],
                                    "ticker string, company string, sector string")
    a = spark.createDataFrame(unique, SCHEMA)
    b = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    left = sorted(tuple(r) for r in V.clean_bars(a, sectors).collect())
    right = sorted(tuple(r) for r in V.clean_bars(b, sectors).collect())
    assert left == right
