"""Benchmark items in documents against a comparison of all windows."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.samples import docs_frame, edited, prose
from thermograph.llm import decontaminate
from thermograph.llm.decontaminate import find_leaks

ITEMS = {1: prose(1, 35), 2: prose(2, 20) + " " + prose(2, 20), 3: "five words make one shingle", 4: "too few words", 5: None,
         6: "the same five words here " * 4, 7: prose(1, 35)}


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def slow_leaks(docs, items):
    found = {}
    for d, text in docs.items():
        own = shingles(text)
        for i, item in items.items():
            other = shingles(item)
            n = min(len(own), len(other))
            for at in range(len(own) - n + 1 if n else 0):
                a, b = Counter(own[at:at + n]), Counter(other)
                score = (a & b).total() / (a | b).total()
                if score >= 0.8:
                    found[d, i] = max(round(score, 9), found.get((d, i), 0))
    return found


def documents():
    near = edited(ITEMS[1], 5, 1)
    return {0: ITEMS[1], 1: f"{prose(9, 100)} {ITEMS[2].upper()}! {prose(8, 50)}", 2: prose(7, 300), 3: None, 4: "",
            5: f"{prose(5, 10)}, {near}", 6: f"x {ITEMS[3]} y", 7: "too few words", 8: ITEMS[6], 9: ITEMS[2][:60],
            10: f"{ITEMS[1]}\n{prose(3, 9)}\n{ITEMS[1]}", 11: ITEMS[1].replace(" ", ", ", 20)}


def frames(spark):
    docs = documents()
    items = spark.createDataFrame([(i, t, "x") for i, t in [*ITEMS.items(), (None, prose(1, 35))]], "item_id long, text string, size string")
    return docs_frame(spark, [*docs.values(), ITEMS[1]], [*docs, None]), items


def test_leaks_equal_those_of_all_windows(spark):
    expected = slow_leaks(documents(), ITEMS)
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_leaks(*frames(spark)).collect()}
    assert got == expected
    assert {(0, 1), (0, 7), (1, 2), (6, 3), (8, 6), (10, 1), (11, 1)} <= set(got)


def test_tables_too_large_to_send_are_shuffled(spark, monkeypatch):
    docs, items = frames(spark)
    expected = set(map(tuple, find_leaks(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_ITEM_ROWS", 0)
    monkeypatch.setattr(decontaminate, "BROADCAST_DOCUMENTS", 0)
    assert set(map(tuple, find_leaks(docs, items).collect())) == expected
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0
