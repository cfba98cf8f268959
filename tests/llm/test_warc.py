"""Archives give back every page, and hold equal payloads once."""

from __future__ import annotations

import base64
import hashlib

from thermograph.llm.warc import archive, read_archives, write_archives

PAGES = [(5, "http://a.example/ü?x=1\r\nInjected: no", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b.example/", "<p>é</p>"),
         (4, "", None), (2, "u", ""), (7, "u", "x" * 100_000), (None, "u", "<p>é</p>"), (8, "u", "HTTP/1.1\r\n\r\nWARC/1.1\r\n"),
         (3, None, "<p>é</p>"), (3, "other text", "alone")]


def frame(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x", "x") for r in rows], "page_id long, url string, html string, hash string, payload string")


def test_pages_come_back_with_revisits_resolved(spark):
    first = {}
    for page, _, html in PAGES:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        again = page is not None and page > first[html or ""]
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if again else "response", first[html or ""] if again else None, None if again else data))
    got = archive(frame(spark).repartition(3)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    def key(r):
        return (r[0] or 0, r[1])

    assert sorted(((*r[:5], None if r[5] is None else bytes(r[5])) for r in got), key=key) == sorted(expected, key=key)


def test_small_payloads_can_be_left_alone(spark, scratch):
    files = write_archives(frame(spark), scratch + "/small", min_bytes=9)
    assert {(r.page_id, r.record_type) for r in read_archives(files).collect() if r.payload_bytes < 9} == {(4, "response"), (2, "response"), (3, "response")}
    assert archive(frame(spark, [])).count() == 0
