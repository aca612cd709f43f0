"""Load rules, sector mapping and deduplication of raw bar records."""

import datetime as dt

import pytest

from tickforge.operators import listings as L
from tickforge.operators import validation as V

T0 = dt.datetime(2026, 1, 5, 10, 0)
T1 = dt.datetime(2026, 1, 6, 10, 0)
SCHEMA = ("source_file string, file_modified timestamp_ntz, record_index int, ticker string, "
          "date string, open double, high double, low double, close double, volume bigint, "
          "sector string, company string")


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame([
        ("Alpha Co", "TECH", "Alpha Co: aaa "),
        ("Alpha Co", "TECH", "Alpha Co: aaa "),
        ("Beta Ltd", "BANKS", "Beta Ltd:\tBBB"),
        ("Beta Two", "ARMS", "Beta Two: BBB"),
        ("Gamma", None, "Gamma: CCC"),
        ("No Colon", "X", "No Colon DDD"),
        ("Long Name Co", "TECH", "Long Name Co: VERYLONGTICKER"),
    ], "COMPANY string, sector string, Symbol string")


@pytest.fixture(scope="module")
def records(spark):
    nan = float("nan")
    rows = [
        ("f1", T0, 0, " aaa\t", "2026-01-02", 1.0, 1.0, 1.0, 10.0, 5, None, None),
        ("f1", T0, 0, " aaa\t", "2026-01-02", 1.0, 1.0, 1.0, 10.0, 5, None, None),
        ("f2", T1, 0, "AAA", "2026-01-02T16:00:00", 1.0, 1.0, 1.0, 11.0, 5, "tech", None),
        ("f0", T1, 3, "AAA", "2026-01-02 00:00:00", 1.0, 1.0, 1.0, 9.0, 5, None, None),
        ("f1", T0, 1, "AAA", "2019-02-30", 1.0, 1.0, 1.0, 10.0, 5, None, None),
        ("f1", T0, 2, "", "2026-01-05", 1.0, 1.0, 1.0, 10.0, 5, None, None),
        ("f1", T0, 3, "BBB", "2026-01-05", 1.0, 1.0, 1.0, nan, None, "BANKS", None),
        ("f1", T0, 4, "BBB", "2026-01-06", 1.0, 1.0, 1.0, 99999999.995, 1, "Arms ", None),
        ("f1", T0, 5, "ZZZ", "20210704", 1.0, 1.0, 1.0, 1.0, 1, None, None),
        ("f1", T0, 6, "CCC", "2026-01-06", 1.0, 1.0, 1.0, 2.0, 1, "X", None),
        ("f1", T0, 7, "VERYLONGTICKER", "2026-01-06", 1.0, 1.0, 1.0, 2.0, 1, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_sector_map(listing):
    got = {r.ticker: (r.company, r.sector) for r in L.sector_map(listing).collect()}
    assert got == {"AAA": ("Alpha Co", "TECH"), "BBB": ("Beta Two", "ARMS"),
                   "CCC": ("Gamma", None), "VERYLONGTICKER": ("Long Name Co", "TECH")}
    conflicts = L.sector_map_conflicts(listing).collect()
    assert [(r.ticker, r.variants, r.rows, r.chosen_sector) for r in conflicts] == [("BBB", 2, 2, "ARMS")]


def test_clean_bars_latest_version_wins(records, listing):
    rows = V.clean_bars(records, L.sector_map(listing)).collect()
    got = {(r.ticker, r.date): (r.close, r.company, r.sector) for r in rows}
    assert got == {
        ("AAA", dt.date(2026, 1, 2)): (11.0, "Alpha Co", "TECH"),
        ("CCC", dt.date(2026, 1, 6)): (2.0, "Gamma", None),
        ("VERYLONGTICKER", dt.date(2026, 1, 6)): (2.0, "Long Name Co", "TECH"),
    }


def test_violations(records, listing):
    got = sorted((r.source_file, r.record_index, r.rule)
                 for r in V.bar_violations(records, L.sector_map(listing)).collect())
    assert got == [
        ("f1", 1, "bad_date"), ("f1", 2, "missing_ticker"), ("f1", 3, "missing_price"),
        ("f1", 3, "missing_volume"), ("f1", 4, "price_out_of_range"), ("f1", 5, "bad_date"),
        ("f1", 5, "unmapped_ticker"),
    ]


def test_violations_partition_records(records, listing):
    """A record reaches the clean input exactly when it has no violation."""
    sectors = L.sector_map(listing)
    bad = {(r.source_file, r.record_index) for r in V.bar_violations(records, sectors).collect()}
    good = {(r.source_file, r.record_index) for r in V.mapped_records(records, sectors).collect()}
    every = {(r.source_file, r.record_index) for r in records.collect()}
    assert bad.isdisjoint(good) and bad | good == every


def test_restated_and_mismatch(records, listing):
    sectors = L.sector_map(listing)
    restated = V.restated_bars(records, sectors).collect()
    assert [(r.ticker, r.versions, r.first_close, r.final_close) for r in restated] == [
        ("AAA", 3, 10.0, 11.0)]
    mismatch = {(r.ticker, r.record_sector): r.records
                for r in V.record_sector_mismatch(records, sectors).collect()}
    assert mismatch == {("BBB", "BANKS"): 1, ("CCC", "X"): 1}


def test_unmapped(records, listing, spark):
    got = {(r.ticker, r.side, r.records)
           for r in V.unmapped_tickers(records, L.sector_map(listing)).collect()}
    assert got == {("BBB", "no_bars", 0)}
