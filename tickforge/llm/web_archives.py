"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC record is a header line whose fields depend on the file's version, then as many bytes as
the line declares.  The converter derives what WARC wants and ARC lacks: record identifiers, ISO
timestamps, record types, and digests.  Payloads that occur more than once in the whole collection
are stored once; the other captures become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.work import open_folder, salted_join, spread_rows, staged, write_file
from tickforge.session import fresh_dir

#: Fields after the URL in an ARC header line, by the version that the file's first record states.
ARC_FIELDS = {"1": ["ip", "date", "type", "length"],
              "2": ["ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"]}
CAPTURES = "path string, record long, key long, digest string, length long, url string, date string"


@dataclass
class Capture:
    record: int
    url: str
    ip: str
    date: str                                       # ISO 8601
    kind: str                                       # media type in the header line
    body: bytes                                     # as declared: HTTP headers and payload
    short: bool                                     # the file ends before the declared length

    @property
    def parts(self) -> tuple[bytes, bytes]:
        """HTTP headers (with the blank line) and payload; no headers if it is no HTTP response."""
        if self.body[:5] == b"HTTP/":
            for gap in (b"\r\n\r\n", b"\n\n"):
                head, found, payload = self.body.partition(gap)
                if found:
                    return head + gap, payload
        return b"", self.body


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_value(head: bytes, name: str | None) -> str | None:
    for line in head.split(b"\n")[1:] if name else ():
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def whole_number(text: str | None) -> int | None:
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def record_id(path: str, record: int) -> str:
    """The same ARC record always gets the same identifier."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rsplit('/', 1)[-1]}#{record}')}>"


def open_archive(uri: str):
    """A binary stream of an archive, decompressed if it is gzipped (one member per record)."""
    system, path = open_folder(uri)
    file = system.open_input_file(path)
    magic = file.read(2)
    file.seek(0)
    return gzip.GzipFile(fileobj=file) if magic == b"\x1f\x8b" else io.BufferedReader(file)


def read_arc(uri: str) -> Iterator[Capture]:
    """The captures of an ARC file, without its version block.  Lines that are no header line are skipped."""
    fields = ARC_FIELDS["1"]
    number = 0
    with open_archive(uri) as file:
        while line := file.readline():
            text = line.decode("utf-8", "replace").strip()
            if not text:
                continue
            if text.startswith("filedesc://"):
                block = file.read(int(text.rsplit(" ", 1)[1]))
                fields = ARC_FIELDS.get(block[:1].decode("latin-1"), fields)
                continue
            url, *values = text.rsplit(" ", len(fields))
            length = whole_number(values[-1]) if len(values) == len(fields) else None
            if length is None:
                continue
            own = dict(zip(fields, values))
            stamp = own["date"][:14] + "19700101000000"[len(own["date"][:14]):]
            body = file.read(length)
            yield Capture(number, url, own["ip"], f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:]}Z",
                          own["type"], body, len(body) < length)
            number += 1


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {v}\r\n" for k, v in headers.items() if v is not None]
    head = "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode()
    return gzip.compress(head + block + b"\r\n\r\n", 4, mtime=0)


def convert(archives: DataFrame, key_header: str | None = None, least: int = 0, folder: str | None = None) -> DataFrame:
    """Write a WARC file for each ARC file of ``archives`` (``path``); returns their ``path``.

    Captures are ordered by the whole number in the HTTP header ``key_header`` if they have one, and
    then by file and place.  Of captures with equal payloads of at least ``least`` bytes, the first
    is a ``response`` and the others are ``revisit`` records of it.  A capture that is no HTTP response
    becomes a ``resource``.  Records cut short by the file's end are kept and marked.
    """
    folder = folder or fresh_dir(archives.sparkSession, "warc")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows = []
            for c in read_arc(path):
                head, payload = c.parts
                rows.append((path, c.record, whole_number(header_value(head, key_header)), digest(payload), len(payload), c.url, c.date))
            if rows:
                yield pa.Table.from_pandas(pd.DataFrame(rows, columns=[x.split()[0] for x in CAPTURES.split(", ")]).astype({"key": "Int64"}),
                                           preserve_index=False).to_batches()[0]

    files = spread_rows(archives.select("path"), "path")
    captures = staged(files.mapInArrow(scan, CAPTURES), "captures")
    place = F.struct(F.col("key").isNull().alias("last"), "key", "path", "record", "url", "date")
    firsts = captures.where(F.col("length") >= least).groupBy("digest").agg(F.min(place).alias("first"))
    decided = salted_join(captures, firsts, ["digest"], spread=F.xxhash64("path", "record")).select(
        "path", "record", "digest", "length", *(F.col(f"first.{c}").alias(f"first_{c}") for c in ("key", "path", "record", "url", "date")))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        """One WARC file from the records of one ARC file."""
        path, known, parts = rows["path"].iloc[0], rows.set_index("record").to_dict("index"), []
        for c in read_arc(path):
            own, (head, payload) = known[c.record], c.parts
            earlier = own["first_path"] is not None and (own["first_path"], own["first_record"]) != (path, c.record)
            headers = {"WARC-Type": "revisit" if earlier and head else "response" if head else "resource",
                       "WARC-Record-ID": record_id(path, c.record), "WARC-Date": c.date, "WARC-Target-URI": c.url,
                       "WARC-IP-Address": c.ip if c.ip != "0.0.0.0" else None,
                       "WARC-Payload-Digest": "sha1:" + own["digest"], "WARC-Truncated": "unspecified" if c.short else None,
                       "Content-Type": "application/http; msgtype=response" if head else c.kind}
            if headers["WARC-Type"] == "revisit":
                headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                            "WARC-Refers-To": record_id(own["first_path"], int(own["first_record"])),
                            "WARC-Refers-To-Target-URI": own["first_url"], "WARC-Refers-To-Date": own["first_date"],
                            "X-Refers-To-Key": None if pd.isna(own["first_key"]) else str(int(own["first_key"])),
                            "X-Payload-Length": str(own["length"])}
            parts.append(warc_record(headers, head if headers["WARC-Type"] == "revisit" else c.body))
        info = warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(path, -1), "WARC-Date": c.date,
                            "Content-Type": "application/warc-fields"}, f"isPartOf: {path.rsplit('/', 1)[-1]}\r\n".encode())
        return pd.DataFrame({"path": [write_file(folder, ".warc.gz", b"".join([info, *parts]))]})

    each = decided.repartition(max(1, min(archives.count(), 100_000)), "path")     # about one task per file
    return staged(each.groupBy("path").applyInPandas(write, "path string"), "warc-files")


def read_warcs(archives: DataFrame, key_header: str | None = None) -> DataFrame:
    """The captures in WARC files (``path``): ``key`` (from the HTTP header ``key_header``), ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and the ``refers_to`` key of revisits.  Digests of stored
    payloads are computed again; one that differs from the record's header is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows = []
            with open_archive(path) as file:
                while line := file.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    headers = {}
                    while (line := file.readline().rstrip(b"\r\n")):
                        name, _, value = line.decode("utf-8", "replace").partition(":")
                        headers[name.lower()] = value.strip()
                    block = file.read(int(headers["content-length"]))
                    kind = headers["warc-type"]
                    if kind == "warcinfo":
                        continue
                    head, payload = Capture(0, "", "", "", "", block, False).parts if kind != "resource" else (b"", block)
                    size, stated = len(payload), headers["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "revisit":
                        size = int(headers["x-payload-length"])
                    elif digest(payload) != stated:
                        raise ValueError(f"{path}: {headers['warc-record-id']} does not match its digest")
                    rows.append((whole_number(header_value(head, key_header)), headers.get("warc-target-uri"), kind, size,
                                 stated, whole_number(headers.get("x-refers-to-key"))))
            if rows:
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["key", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"])

    return spread_rows(archives.select("path"), "path").mapInArrow(
        read, "key long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long")
