"""ARC files of both versions become equivalent WARC files.  The archives are made up for the tests."""

import gzip

from tickforge.llm.web_archives import convert, digest, read_arc, read_warcs


def arc(version, records, packed):
    extra = " 200 - - 0 name" if version == 2 else ""
    block = f"{version} 0 test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    parts = [f"filedesc://a.arc 0.0.0.0 20000101000000 text/plain{extra} {len(block)}\n".encode() + block + b"\n"]
    parts += [f"{url} 192.0.2.1 {date} text/html{extra} {len(body)}\n".encode() + body + b"\n" for url, date, body in records]
    return b"".join(map(gzip.compress, parts) if packed else parts)


def http(key, payload):
    return f"HTTP/1.0 200 OK\r\nX-Key: {key}\r\n\r\n".encode() + payload


def test_conversion_keeps_captures_and_refers_to_the_first(spark, tmp_path):
    first = arc(1, [("http://a/b c", "20010203040506", http(5, b"same")), ("http://a/", "2001", http(2, b""))], True)
    second = arc(2, [("http://b/", "20020203040506", http(3, b"same")), ("ftp://b/f", "20020203040506", b"plain"),
                     ("http://b/2", "20020203040507", http(9, b"cut short"))], False)[:-5]
    for name, data in (("one.arc.gz", first), ("two.arc", second)):
        (tmp_path / name).write_bytes(data)
    captures = list(read_arc(str(tmp_path / "one.arc.gz")))
    assert [(c.url, c.date) for c in captures] == [("http://a/b c", "2001-02-03T04:05:06Z"), ("http://a/", "2001-01-01T00:00:00Z")]
    archives = spark.createDataFrame([(str(tmp_path / n),) for n in ("one.arc.gz", "two.arc")], "path string")
    rows = {(r["key"], r["url"]): tuple(r)[2:] for r in read_warcs(convert(archives, "X-Key"), "X-Key").collect()}
    same = digest(b"same")
    assert rows[3, "http://b/"] == ("response", 4, same, None)
    assert rows[5, "http://a/b c"] == ("revisit", 4, same, 3)
    assert rows[2, "http://a/"] == ("response", 0, digest(b""), None)
    assert rows[None, "ftp://b/f"] == ("resource", 5, digest(b"plain"), None)
    assert rows[9, "http://b/2"][1] < 9
