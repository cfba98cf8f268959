"""Invertible fingerprints against sets of paragraphs."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, prose
from thermograph.llm import fingerprints


def paragraphs(text):
    found = set()
    for p in text.split("\n"):
        found.update(re.split(r"(?<=[.!?])[ \t]", p) if len(p) > 400 else [p])
    return {p for p in found if p.strip(" ")}


def likeness(one, other):
    a, b = paragraphs(one), paragraphs(other)
    return len(a & b) / len(a | b) if a | b else 1.0


def slow(rows):
    """Expected results of rows with an id, as (doc_id, text)."""
    rows = sorted(rows)
    out = []
    for (doc, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        out.append((doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), round(likeness(text, edited), 9), round(likeness(text, following), 9)))
    return sorted(out)


def found(frame):
    return fingerprints.compare_with_edits(frame).collect()


def test_likeness_equals_that_of_the_paragraphs(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(2)
    lines = [prose(i, rng.randrange(1, 30)) + rng.choice(["", " é. A!", "?"]) for i in range(60)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.choice([0, 1, 3, 9, 40, 60]))) for _ in range(150)]
    texts += ["", " \n\n ", ". ".join(lines), ". ".join(lines) + "!", "\n".join(prose(i, 5) for i in range(3000)), "x" * 200_000]
    ids = [-2**63, 2**63 - 1, *rng.sample(range(-10_000, 10_000), len(texts) - 2)]
    rows = found(docs_frame(spark, texts, ids).repartition(4))
    got = [(r.doc_id, r.n_chars, r.edited_sha256, round(r.near_edited, 9), round(r.near_next, 9)) for r in rows]
    assert sorted(got) == slow(list(zip(ids, texts, strict=True)))
    prints = {}
    for r in rows:
        assert prints.setdefault(texts[ids.index(r.doc_id)], r.fingerprint) == r.fingerprint
    assert len(set(prints.values())) == len({frozenset(paragraphs(t)) for t in texts})


def test_differing_paragraphs_can_be_read_from_two_fingerprints(spark):
    one, other = "a\nb\nc\nd", "b\nd\ne"
    frame = spark.createDataFrame([(one, other)], "one string, other string")
    cells = [fingerprints.sketch(fingerprints.paragraph_digests(F.col(c))) for c in ("one", "other")]
    read = frame.select(fingerprints.differences(*cells).alias("d")).first().d
    digests = {r.digest: r.p for r in spark.createDataFrame([(p,) for p in "abcde"], "p string").select("p", F.xxhash64("p").alias("digest")).collect()}
    assert sorted((digests[r.digest], r.n) for r in read) == [("a", 1), ("c", 1), ("e", -1)]


def test_odd_rows(spark):
    rows = found(docs_frame(spark, [None, "a\nb", "a\nb", "c", "d"], [1, 2, 2, None, None]))
    assert sorted((r.doc_id or 0, r.n_chars, r.near_edited, r.near_next) for r in rows) == [
        (0, 1, 1.0, 0.0), (0, 1, 1.0, 0.0), (1, 0, 1.0, 0.0), (2, 3, 0.5, 0.0), (2, 3, 0.5, 1.0)]
    assert found(docs_frame(spark, [])) == []
    assert [r.near_next for r in found(docs_frame(spark, ["only"]))] == [1.0]
