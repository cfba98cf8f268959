"""Web archives in which repeated payloads are stored once.

Headers alone are shuffled by payload digest: the record with the smallest
page_id keeps its payload, and the others become revisit records that refer
to it.  Every task then writes one archive of separately compressed records
with fresh headers to the shared folder.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.decontaminate import bounded
from thermograph.llm.shared_files import create, open_file
from thermograph.operators.joins import materialize
from thermograph.session import new_run_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BROADCAST_REVISITS = 500_000
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"),
              ("WARC-Date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
              *([] if url is None else [("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~"))]),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              *([] if refers_to is None else [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(file: gzip.GzipFile) -> Iterator[dict]:
    """Records of one archive, one at a time; the payload of a revisit is null."""
    while file.readline():
        fields = {}
        while line := file.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        http, _, payload = file.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        file.read(4)
        kind, page, first = fields["WARC-Type"], fields["WARC-Record-ID"], fields.get("WARC-Refers-To")
        yield {"page_id": int(page[10:-1]) if page.startswith("<urn:page:") else None, "url": fields.get("WARC-Target-URI"),
               "record_type": kind, "refers_to": first and int(first[10:-1]),
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
               "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": None if kind == "revisit" else payload}


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, hash, refers_to) of pages whose payload one with a smaller page_id has as well."""
    heads = (pages.select("page_id", F.sha1("payload").alias("hash"), F.length("payload").alias("size"))
             .where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull()).drop("size"))
    first = heads.groupBy("hash").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return heads.join(first, "hash").where("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every page; returns (path, records), one row per archive.

    ``pages`` needs page_id, url and html; a null html is an empty payload.
    Payloads below ``min_bytes`` are always stored.  Pages without a page_id
    are stored in full and never referred to, and so are rows that repeat the
    smallest page_id of a payload.  An empty table gives no archive.
    """
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    known = bounded(materialize(find_revisits(given, min_bytes)), BROADCAST_REVISITS)
    resolved = (given.withColumn("hash", F.sha1("payload")).join(known, ["page_id", "hash"], "left")
                .select("page_id", "url", "payload", "refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page_id, url, payload, first in zip(*[batch[c] for c in ("page_id", "url", "payload", "refers_to")], strict=True):
                out = out or create(path)
                out.write(gzip.compress(record(page_id.as_py(), url.as_py(), payload.as_py(), first.as_py()), 6))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return materialize(resolved.mapInArrow(run, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives that ``write_archives`` returned; each archive is read by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows: list[dict] = []
            size = 0
            with open_file(path) as file, gzip.GzipFile(fileobj=file) as plain:
                for row in read_records(plain):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 1 << 23 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("page_id", number), ("url", text), ("record_type", text), ("refers_to", number),
                        ("payload_digest", text), ("payload_bytes", number), ("payload", pa.binary())])
    return archives.select("path").mapInArrow(run, RECORDS)


def archive(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write deduplicated archives of ``pages`` to a new shared folder and read all records back."""
    return read_archives(write_archives(pages, new_run_dir(pages.sparkSession, "archives"), min_bytes))
