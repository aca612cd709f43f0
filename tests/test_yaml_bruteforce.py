"""yaml_scan and yaml_ingest_report against a plain Python reading of the same files."""

import math
import os
import re

import pandas as pd
import pytest
import yaml

from tickforge.plans import deliveries

FIELDS = ("ticker", "date", "open", "high", "low", "close", "volume", "sector", "company")
NAME = re.compile(r"(^|/)[^/_.][^/]*\.(yaml|yml)$")
NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INTEGER = re.compile(r"^\s*[+-]?\d+\s*$")


def parse(content: bytes):
    if content.startswith(b"\xef\xbb\xbf"):
        content = content[3:]
    try:
        doc = yaml.load(content.decode("utf-8").replace("\r\n", "\n"), Loader=yaml.BaseLoader)
    except Exception:
        return "error", []
    if isinstance(doc, dict):
        return "loaded", [(0, doc)]
    if isinstance(doc, list):
        return "loaded", [(i, d) for i, d in enumerate(doc) if isinstance(d, dict)]
    return "unsupported", []


def text(value):
    if value is None or isinstance(value, (list, dict)) or value in ("", "~", "null", "Null", "NULL"):
        return None
    return value


def expected(tables):
    files = pd.read_parquet(os.path.join(tables, "bar_files.parquet"))
    records, reports = [], []
    for path, content in zip(files["path"], files["content"]):
        if not NAME.search(path):
            continue
        status, items = parse(bytes(content))
        reports.append((path, status, len(items)))
        for index, item in items:
            fields = {}
            for key, value in item.items():
                if key.lower() in FIELDS and key.lower() not in fields:
                    fields[key.lower()] = text(value)
            row = [path, index]
            for f in FIELDS:
                v = fields.get(f)
                if f in ("open", "high", "low", "close"):
                    v = float(v) if v is not None and NUMBER.match(v) else None
                elif f == "volume":
                    v = int(v) if v is not None and INTEGER.match(v) else None
                row.append(v)
            records.append(tuple(row))
    return sorted(records, key=lambda r: (r[0], r[1])), sorted(reports)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scan_matches_plain_python(spark, data_dir, which):
    tables = os.path.join(data_dir, which)
    want_records, want_reports = expected(tables)
    got_records = sorted((tuple(r) for r in deliveries.yaml_scan(spark, tables).collect()),
                         key=lambda r: (r[0], r[1]))
    assert len(got_records) == len(want_records)
    for g, w in zip(got_records, want_records):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)
    got_reports = sorted(tuple(r) for r in deliveries.yaml_ingest_report(spark, tables).collect())
    assert got_reports == want_reports
