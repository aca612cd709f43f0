"""File sources: a delivery folder read recursively, and the listing CSV with CRLF line ends."""

import os

from tickforge.operators.listings import sector_map
from tickforge.session import fresh_dir
from tickforge.sources.csv_io import export_csv, read_listing_csv


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_listing_csv_round_trip(spark):
    root = fresh_dir(spark, "listing-test")
    path = os.path.join(root, "listing.csv")
    # A made-up sector listing with CRLF line ends and no final newline.
    _write(path, b'COMPANY,sector,Symbol\r\nAlpha Co,TECH,Alpha Co: AAA\r\n"Beta, Ltd",METALS & ORES,Beta Ltd:BBB')
    listing = read_listing_csv(spark, path)
    got = sorted(tuple(r) for r in sector_map(listing).collect())
    assert got == [("AAA", "Alpha Co", "TECH"), ("BBB", "Beta, Ltd", "METALS & ORES")]
    out = os.path.join(root, "export")
    export_csv(listing, out)
    back = spark.read.option("header", True).csv(out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in listing.collect())


def test_exported_text_reads_back_as_it_was(spark):
    # Made-up names with edge spaces, quotes, a backslash, a comma and a line break.
    rows = [("  A Co ", "TECH", "A: A"), ('B "best" Co', "x, y", "B\\"), ("C\nCo", "\tTECH", "C: C")]
    out = os.path.join(fresh_dir(spark, "text-export-test"), "names")
    export_csv(spark.createDataFrame(rows, "COMPANY string, sector string, Symbol string"), out)
    assert sorted(tuple(r) for r in read_listing_csv(spark, out).collect()) == sorted(rows)
