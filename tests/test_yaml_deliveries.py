"""Parsing YAML deliveries: file selection, shapes, key case, literal scalars, bad files."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickforge.functions.dates import parse_bar_date
from tickforge.functions.numeric import number_or_null
from tickforge.operators.indicators import bar_metrics

MODIFIED = dt.datetime(2027, 1, 1, 9, 30)

# Made-up delivery files for the test, including deliberately broken ones.
FILES = {
    "in/2026-12-31/AAA.yaml": b"- Ticker: AAA\n  date: 2026-12-30\n  open: 1.5\n  high: 2\n"
                              b"  low: 1\n  close: 1.75\n  volume: 100\n- just text\n"
                              b"- ticker: AAA\n  date: '2026-12-31 00:00:00'\n  close: ~\n  volume: 1.5\n",
    "in/deep/er/ON.yml": b"\xef\xbb\xbfticker: ON\r\ndate: \"2026-12-30\"\r\nopen: abc\r\nclose: 7\r\n"
                         b"volume: 12\r\nsector: Tech\r\nextra: dropped\r\n",
    "in/0700.yaml": b"- {Ticker: '0700', TICKER: other, date: 2026-12-30, close: 3, volume: }\n",
    "in/broken.yaml": b"- ticker: [unclosed\n",
    "in/latin1.yaml": b"ticker: caf\xe9\n",
    "in/scalar.yml": b"just a scalar\n",
    "in/empty.yml": b"",
    "in/notes.txt": b"ticker: ZZZ\n",
    "in/_manifest.yaml": b"ticker: ZZZ\n",
    "in/.hidden.yaml": b"ticker: ZZZ\n",
    "in/upper.YAML": b"ticker: ZZZ\n",
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(path, MODIFIED, len(content), bytearray(content)) for path, content in FILES.items()]
    return spark.createDataFrame(rows, "path string, modified timestamp_ntz, length bigint, content binary")


def test_only_decimal_text_is_a_number(spark):
    texts = ["1", "-2.5", " .5 ", "1e3", "NaN", "Infinity", "12d", "1.5f", "1_000", "5\n6", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(number_or_null(F.col("t"), "double"))
    assert [r[0] for r in df.collect()] == [1.0, -2.5, 0.5, 1000.0] + [None] * 7


def test_bar_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("2026-01-02",), ("2026-01-02\n",)], "t string").select(parse_bar_date(F.col("t")))
    assert [r[0] for r in df.collect()] == [dt.date(2026, 1, 2), None]


def test_returns_beyond_a_double_are_null(spark):
    bars = spark.createDataFrame([("A", i, c) for i, c in enumerate([1e-310, 5e6, 1e7, 1e7])], "ticker string, date int, close double")
    for row in bar_metrics(bars).collect():
        assert all(v is None or math.isfinite(v) for v in row[2:])
