"""Small made-up documents for the tests of this folder."""

from __future__ import annotations

import random

# A documents-like schema with columns whose names clash with operators' own.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, "
        "bucket string, fingerprint string, component_id string, node string, piece string")


def docs_frame(spark, texts, ids=None, langs=None):
    ids = range(len(texts)) if ids is None else ids
    langs = ["en"] * len(texts) if langs is None else langs
    return spark.createDataFrame(
        [(i, t, lang, None, None, "x", "x", "x", "x", "x") for i, t, lang in zip(ids, texts, langs, strict=True)], DOCS)


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Random words; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    """``text`` with some words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)
