"""Removed bytes against a dictionary of all strings."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from tests.llm.samples import docs_frame, edited, prose
from thermograph.llm import repeats


def slow(texts, ids, length):
    """Remaining bytes and number of removed runs of each text."""
    texts = [(t or "").encode() for t in texts]
    low = {}
    for doc, t in zip(ids, texts, strict=True):
        for i in range(len(t) - length + 1 if doc is not None else 0):
            low[t[i:i + length]] = min(doc, low.get(t[i:i + length], doc))
    out = []
    for doc, t in zip(ids, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1 if doc is not None else 0):
            if low[t[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        out.append((bytes(c for c, g in zip(t, gone, strict=True) if not g), bytes(gone).lstrip(b"\0").count(b"\0\1") + (1 in gone)))
    return out


def sample_texts():
    rng = random.Random(9)
    passages = [prose(s, 14) for s in range(6)]
    texts = [None, "", "short", "x" * 49, "x" * 50, "x" * 51, "x" * 500, "ab" * 200, "é" * 60, "aé" * 60]
    base = prose(100, 200)
    for s in range(70):
        mine = prose(1000 + s, 60).split(" ")
        for p in rng.sample(passages, 2):
            mine.insert(rng.randrange(len(mine)), p[rng.randrange(9):])
        texts.append(" ".join(mine))
        texts.append(edited(base, s, 4) if s % 3 else base)
        texts.append(base[rng.randrange(100):][:rng.randrange(45, 60)])
    return texts


@pytest.mark.parametrize(("slice_bytes", "common"), [(1 << 21, 20), (700, 20), (1 << 21, 3)])
def test_removed_bytes_equal_those_of_a_full_search(spark, monkeypatch, slice_bytes, common):
    monkeypatch.setattr(repeats, "SAMPLE", 1.0)
    monkeypatch.setattr(repeats, "COMMON_LEAST", common)
    texts = sample_texts()
    ids = random.Random(3).sample(range(-50, 1000), len(texts))
    frame = docs_frame(spark, texts, ids).repartition(5)
    got = {r.doc_id: r for r in repeats.remove_repeats(frame, 50, slice_bytes).collect()}
    for doc, text, (kept, spans) in zip(ids, texts, slow(texts, ids, 50), strict=True):
        n = len((text or "").encode())
        assert (got[doc].kept, got[doc].n_spans, got[doc].n_bytes, got[doc].n_removed) == (kept, spans, n, n - len(kept))


def test_shuffled_ranges_missing_ids_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BROADCAST_BYTES", -1)
    same = prose(1, 30)
    rows = repeats.remove_repeats(docs_frame(spark, [same] * 5 + [None], [None, 4, 4, 7, 7, None])).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 0), (0, len(same)), (4, len(same)), (4, len(same)), (7, 0), (7, 0)]
    assert repeats.remove_repeats(docs_frame(spark, [])).count() == 0


def test_a_passage_in_many_surroundings_gives_as_many_stretches():
    count, passage = 300_000, prose(4, 20).encode()[:70]
    texts = [b"%08d" % i + passage for i in range(count)]
    cut = repeats._together([(t, i, 0) for i, t in enumerate(texts)])
    rank, stretch, *_, first, _ = repeats._anchors(*cut, 50)
    ranks, seen = np.unique(rank[first == 0], return_counts=True)
    same = stretch[(first == 0) & (rank == ranks[seen.argmax()])]
    assert len(np.unique(same)) == len(same) > count / 2


def test_a_common_passage_sends_few_rows_whatever_surrounds_it(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE", 1.0)
    passage, count = prose(4, 20), 2000
    texts = [f"{prose(1000 + i, 12)} {passage} {prose(9000 + i, 12)}" for i in range(count)]
    docs = docs_frame(spark, texts).selectExpr("doc_id", "cast(text as binary) text").coalesce(1)
    sent = repeats._find_anchors(docs, 50, 4, 1 << 21, repeats._common_ranks(docs, 50, 1 << 21)).where(f"kind = {repeats._SEND}")
    ranks = repeats._from_blobs([r.data for r in sent.collect()], repeats._ANCHORS)[0]
    assert np.unique(ranks, return_counts=True)[1].max() < count / 50


def test_no_shuffle_holds_all_anchors(spark, monkeypatch):
    sent, settle = [], repeats._settle_anchors

    def watched(found, length, parts):
        sent.append(found.where(f"kind = {repeats._SEND}").selectExpr("sum(length(data))").first()[0])
        return settle(found, length, parts)

    monkeypatch.setattr(repeats, "_settle_anchors", watched)
    repeats.remove_repeats(docs_frame(spark, [prose(i, 300) for i in range(40)]))
    assert 0 < max(sent) < 0.6 * sum(sent)


def test_ranges_are_not_stored_one_by_one_in_many_parts():
    doc = np.arange(4000)
    rows = repeats._dealt(repeats._COVER, doc, [doc, doc, doc + 50], repeats._RANGES, 2000)
    assert len(rows) <= repeats.RANGE_PARTS
    assert sorted(repeats._from_blobs([data for *_, data in rows], repeats._RANGES)[0]) == doc.tolist()


def test_finding_repeats_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := f.rpartition("/")[2]).startswith("shuffle_")}

    before, texts = shuffled(), [f"{prose(i, 30)} {prose(i % 9, 20)}" for i in range(60)]
    found = repeats._stored_ranges(docs_frame(spark, texts).selectExpr("doc_id", "cast(text as binary) text"), 50)
    deadline = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert found.count() > 40


def test_the_ends_of_two_cut_characters_do_not_make_a_new_one(spark):
    first, second = "\u0129" + "x" * 60 + "\u00e8", "\u0129" + "y" * 9
    ranges = np.array([[1, 63]], dtype="<u4").tobytes()
    frame = spark.createDataFrame([(first.encode(), ranges), (second.encode(), b"")], "text binary, ranges binary")
    assert [r[0] for r in frame.select(repeats._cut_text("text", "ranges")).collect()] == ["", second]
