"""Token files give back exactly what was written."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import docs_frame, prose
from thermograph.llm import tokens
from thermograph.llm.token_files import EliasFano, stored_tokens
from thermograph.llm.tokens import tokenizer_json


def test_elias_fano_selects_any_range():
    rng = np.random.default_rng(2)
    for values in ([], [0], [-5, -5, 7], [0] * 700, np.cumsum(rng.integers(0, 900, 3000)), np.arange(600) - 300,
                   np.sort(rng.integers(-2**62, 2**62, 50))):
        values = np.array(values, dtype=np.int64)
        packed = EliasFano.of(values).to_bytes()
        stored = EliasFano.from_bytes(packed)
        for first, last in ((0, len(values)), (1, 2), (255, 257), (256, 600), (len(values) - 1, len(values)), (3, 3)):
            first = max(first, 0)
            assert stored.select(first, last).tolist() == values[first:last].tolist()
    assert len(EliasFano.of(np.arange(0, 10**7, 1000)).to_bytes()) < 10**4 * 13 / 8 + 400


def test_documents_come_back_in_order(spark):
    ids = [9, 4, -3, 4, None, 1000, 5, *range(2000, 2300)]
    texts = ["b", "same", None, "other", "no name", prose(1, 4000), "", *[prose(i, i % 7) for i in range(300)]]
    tokenizer = Tokenizer.from_str(tokenizer_json())
    rows = stored_tokens(docs_frame(spark, texts, ids)).orderBy("start").collect()
    order = sorted(zip(ids, texts, strict=True), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(rows, order, strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, expected)
        start += len(expected)


def test_empty_table(spark):
    assert stored_tokens(docs_frame(spark, [])).count() == 0


def test_ids_stay_right_when_the_word_memory_turns_over(monkeypatch):
    monkeypatch.setattr(tokens, "WORD_LIMIT", 5)
    encoder, tokenizer = tokens.TextEncoder(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    for text in [prose(i % 4, 60) + " End, of: it!" for i in range(12)]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == expected
    assert len(encoder) <= 7 and len(encoder._older) <= 7
