"""Resampling against plain Python, and whether the sample resembles its target."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tests.llm.samples import docs_frame, prose
from thermograph.llm import resampling


def runs(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)], len(words)


def slow(texts, ids, target, longest, buckets, percent, min_words):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(r) for t in texts for r in runs(t, longest)[0])
    t = Counter(bucket(r) for x in target for r in runs(x, longest)[0])
    rows = []
    for doc, text in zip(ids, texts, strict=True):
        found, words = runs(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
                     for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= min_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return sorted((*r[:4], rank.get(r[0], 0)) for r in rows)


@pytest.mark.parametrize(("longest", "digit_bits"), [(1, 12), (2, 3), (3, 5)])
def test_scores_and_ranks_equal_those_of_a_plain_sort(spark, monkeypatch, longest, digit_bits):
    monkeypatch.setattr(resampling, "_SLICE", 100)
    rng = random.Random(longest)
    texts = [prose(i % 60, rng.randrange(4, 60), 40) for i in range(300)] + [None, "", "É Straße A1-b2_c3", "x" * 5000, "a " * 9000]
    ids = [-2**63, 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    target = [prose(i, 30, 10) for i in range(20)] + [None]
    got = resampling.resample(docs_frame(spark, texts, ids).repartition(4), docs_frame(spark, target), 30, 20, longest, 500,
                              block_rows=50, digit_bits=digit_bits)
    assert sorted((*r[:4], r.rank or 0) for r in got.collect()) == slow(texts, ids, target, longest, 500, 30, 20)


def test_the_sample_leans_towards_the_target(spark):
    texts = ["good " * 25 + prose(i, 20) if i % 5 == 0 else "poor " * 25 + prose(i, 20) for i in range(500)]
    target = docs_frame(spark, ["good " * 30 + prose(9000 + i, 20) for i in range(50)])
    drawn = resampling.drawn_documents(docs_frame(spark, texts), target, percent=10).collect()
    assert len(drawn) == 50 and all(r.text.startswith("good") for r in drawn)


def test_odd_rows(spark):
    frame = docs_frame(spark, [prose(1, 30)] * 4 + [None, prose(2, 30)], [1, 1, 1, 1, 2, None])
    rows = resampling.resample(frame, docs_frame(spark, []), percent=50).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 1), (1, 2), (2, 0)]
    assert resampling.resample(docs_frame(spark, []), docs_frame(spark, ["a"])).count() == 0
