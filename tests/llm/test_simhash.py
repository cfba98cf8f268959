"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import docs_frame, edited, prose
from thermograph.llm.components import connected_components
from thermograph.llm.simhash import fingerprint, near_duplicates


def slow_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, radius):
    """Smallest index reachable from each, by repeated passes over all pairs."""
    low = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


TEXTS = ["", None, "One", "one", "a b c", "A B C", "a b c d", "É É É é", "x y z\x0bw\tv u", "  \n ",
         *[prose(1, 300)] * 3, *[edited(prose(1, 300), s, 3) for s in range(60)],
         *[prose(s, 200) for s in range(10, 30)], *[edited(prose(s, 200), s, 1) for s in range(10, 30)]]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in TEXTS:
        assert fingerprint(None if text is None else text.encode(), 4) == slow_fingerprint(text)


@pytest.mark.parametrize(("rounds", "limit"), [((6, 8, 12), 20_000), ((6, 8), 10)])
def test_groups_equal_those_of_all_pairs(spark, rounds, limit):
    got = near_duplicates(docs_frame(spark, TEXTS), 4, 4, rounds, limit).collect()
    prints = [slow_fingerprint(t) for t in TEXTS]
    low = slow_groups(prints, 4)
    assert sorted(map(tuple, got)) == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, low, strict=True))]
    assert len(set(low)) < len(TEXTS) - 30


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = docs_frame(spark, ["a b", "a b", "a b", prose(5, 50), ""], ids=[7, 7, None, None, 3])
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(7, 7), (None, 7), (None, None), (3, 3)}
    assert near_duplicates(docs).count() == 5
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    rng = np.random.default_rng(3)
    chain = [(int(a), int(a) + 1) for a in rng.permutation(60)]
    hub = [(100, 101 + i) for i in range(40)] + [(101, 101), (None, 5), (200, 140)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain + hub, "x long, y long")).collect()))
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in [*range(101, 141), 200]}
