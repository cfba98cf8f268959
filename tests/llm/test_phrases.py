"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import docs_frame
from thermograph.llm import phrases


def slow(texts, langs, max_words, min_count, top):
    counts, total = Counter(), Counter()
    for text, lang in zip(texts, langs, strict=True):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    often = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= min_count}
    rows = []
    for (lang, words), a in often.items():
        if any(o == lang and len(w) > len(words) and 100 * n >= 50 * a
               and any(w[i:i + len(words)] == words for i in range(len(w))) for (o, w), n in often.items()):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], total[lang]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def sample():
    rng = random.Random(5)
    words = ["The", "the", "New", "york", "city", "é", "É", " ", "ab", "to", "be", "\x1f"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", "\t", ", ", "\n", "\r", ". "]) for _ in range(rng.randrange(60)))
             for _ in range(150)]
    texts += ["new york city"] * 30 + [None, "", " . ", "a", "x " * 30_000, "long " + "y" * 50_000]
    return texts, [rng.choice(["en", "de", None, "und"]) for _ in texts]


@pytest.mark.parametrize(("max_words", "ranked"), [(3, 1000), (4, 1000), (4, 7), (3, 0)])
def test_collocations_equal_those_of_a_full_count(spark, monkeypatch, max_words, ranked):
    monkeypatch.setattr(phrases, "_SLICE", 1000)
    monkeypatch.setattr(phrases, "_HELD_PAIRS", 500)
    texts, langs = sample()
    frame = docs_frame(spark, texts, langs=langs).repartition(3)
    got = phrases.mine_collocations(frame, max_words, min_count=5, top=40, ranked=ranked)
    assert sorted(map(tuple, got.collect())) == slow(texts, langs, max_words, 5, 40)


def test_rare_phrases_are_not_sent_where_some_frequent_ones_have_no_number(spark):
    rng = random.Random(2)
    often, rare = [f"o{i}" for i in range(40)], iter(range(10**6))
    texts = [" ".join(x for _ in range(60) for x in (rng.choice(often), f"r{next(rare)}")) + " one two three" for _ in range(50)]
    docs = phrases._texts(docs_frame(spark, texts))
    words = phrases.count_words(docs).where("phrase is not null and n >= 10")
    ranks = phrases.Ranks([], [], complete=False)
    ranks.marks = phrases._marked(words, 1)
    sent = phrases._sent_others(docs, ranks, 2)
    assert {bytes(r.phrase) for r in sent.collect()} == {b"one two", b"two three"}


def test_crowded_tiles_count_like_a_sorted_list(monkeypatch):
    monkeypatch.setattr(phrases, "_CROWDED", 50)
    rng = np.random.default_rng(1)
    pairs = (rng.zipf(1.2, 20_000) % 9000) << 32 | (rng.zipf(1.2, 20_000) % 9000)
    keys, counts = phrases._count_pairs(pairs)
    order = np.argsort(keys)
    expected = np.unique(pairs, return_counts=True)
    assert (keys[order] == expected[0]).all() and (counts[order] == expected[1]).all()
    back = phrases._from_blob(phrases._blob(keys, counts))
    assert (back[0] == expected[0]).all() and (back[1] == expected[1]).all()


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_collocations(docs_frame(spark, [])).count() == 0
    assert phrases.mine_collocations(docs_frame(spark, [None, ""])).count() == 0
