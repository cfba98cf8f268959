"""Packing: every token in its place, and no more sequences than needed."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import docs_frame, prose
from thermograph.llm import packing
from thermograph.llm.packing import best_fit_decreasing, lower_bound, pack_pieces, token_pieces
from thermograph.llm.tokens import text_encoder, tokenizer_json

TEXTS = [None, "", "  ", "Hello, world!", "It's 3.14 ... déjà-vu É́ <|endoftext|> <|ENDOFTEXT|>", "x\x1cy z Ünï.",
         "a.b, c!! 'S don'T",
         "Ça été, naïve?! Straße. a\u0301b, \u0301c İki ΣΑΣ ﬁ ½, ab½? x\xady \U0001F600! 12ab,34.&&& ...tis a<|endoftext|>b", prose(1, 5000), prose(2, 700), prose(2, 700)]


def fewest(lengths, capacity):
    """Number of sequences of the best packing, by trying all."""
    best = len(lengths)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for k in range(len(free)):
            if free[k] >= lengths[i]:
                place(i + 1, [*free[:k], free[k] - lengths[i], *free[k + 1:]])
        place(i + 1, [*free, capacity - lengths[i]])

    place(0, [])
    return best


def test_encoder_gives_the_ids_of_the_tokenizer():
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json()), text_encoder(tokenizer_json())
    for text in TEXTS:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(None if text is None else text.encode()), "<u4").tolist() == expected


def test_every_letter_before_a_mark_gets_the_ids_of_the_tokenizer():
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json()), text_encoder(tokenizer_json())
    letters = [c for c in map(chr, range(0x30000)) if c.isalnum() and len(c.encode(errors="replace")) > 1 and ord(c) not in range(0x3400, 0xD7A4)]
    for at in range(0, len(letters), 500):
        text = " ".join(f"a{c}." for c in letters[at:at + 500])
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_bound_lies_between_the_tokens_and_the_best_packing():
    rng = random.Random(4)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(7)]
        bound = lower_bound(np.array(lengths), 20)
        assert -(-sum(lengths) // 20) <= bound <= fewest(lengths, 20)
        assert len(best_fit_decreasing(np.array(lengths), 20)[2]) >= fewest(lengths, 20)


def check_places(rows, capacity):
    at = defaultdict(list)
    for r in rows:
        at[r.sequence_id].append((r.offset, r.length))
    for places in at.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(at)


def test_pieces_rebuild_every_document(spark):
    docs = docs_frame(spark, TEXTS, ids=[None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9])
    tokenizer = Tokenizer.from_str(tokenizer_json())
    rows = pack_pieces(token_pieces(docs, 256, 0), 256, group_pieces=10).collect()
    sequences = check_places(rows, 256)
    assert sequences <= -(-sum(r.length for r in rows) // 256) + 1
    rows.sort(key=lambda r: (r.doc_id or 0, r.piece))
    expected = {i or 0: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
                for i, t in zip([None, 1, 2, 3, 4, 5, 6, 7, 8], TEXTS, strict=False)}
    for doc, pieces in groupby((r for r in rows if r.doc_id != 9), key=lambda r: r.doc_id or 0):
        pieces = list(pieces)
        assert [r.start for r in pieces] == [256 * i for i in range(len(pieces))]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == expected[doc]
    assert sum(r.length for r in rows if r.doc_id == 9) == 2 * (len(tokenizer.encode(TEXTS[9], add_special_tokens=False).ids) + 1)


def test_groups_exchange_until_few_sequences_are_left(spark):
    rng = random.Random(1)
    lengths = [min(100, 1 + int(rng.expovariate(1 / 30))) for _ in range(5000)]
    rows = pack_pieces(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "name long, length long"), 100,
                       group_pieces=500).collect()
    assert sorted((r.name, r.length) for r in rows) == list(enumerate(lengths))
    assert check_places(rows, 100) <= lower_bound(np.array(lengths), 100) + 1
    assert pack_pieces(spark.createDataFrame([], "length long"), 100).count() == 0


def test_a_gap_to_the_bound_is_stored(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "new_run_dir", lambda _, name: f"{scratch}/{name}")
    rows = pack_pieces(spark.createDataFrame([(n,) for n in [9, 8, 8, 8, 5, 3, 2]], "length long"), 15).collect()
    assert len({r.sequence_id for r in rows}) == 4
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/packing_bound/bound").collect()] == [(4, 3)]
