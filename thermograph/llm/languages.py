"""Language of documents, in two steps: first the family, then the language within it.

Linear support vector machines decide between any two families, and then
between any two languages of the winning family.  They see the frequencies of
hashed strings of three bytes over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1 << 11
# Labelled documents per language that the machines are fitted on at most.
SAMPLE_DOCUMENTS = 400
UNKNOWN = "und"
# Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "pl", "cs", "sk", "uk", "bg", "sr", "hr", "sl"),
}


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed three-byte strings; a vector of length one."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(DIMENSIONS)
    for at in range(0, max(1, len(data) - 2), 1 << 20):
        part = data[at:at + (1 << 20) + 2]
        codes = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        counts += np.bincount(codes, minlength=DIMENSIONS)
    return np.sqrt(counts / max(counts.sum(), 1))


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss, by accelerated descent."""
    x, y = np.c_[x, np.ones(len(x))], np.where(positive, 1.0, -1.0)
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    now = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        before, now = now, ahead - (penalty * ahead - 2 * x.T @ (balance * y * slack)) / (4 + penalty)
        ahead = now + step / (step + 3) * (now - before)
    return now


class Discriminator:
    """Decides between classes by a vote of machines for every two of them."""

    def __init__(self, x: np.ndarray, labels: np.ndarray) -> None:
        self.classes = sorted(set(labels.tolist()))
        self._pairs = list(combinations(range(len(self.classes)), 2))
        self._machines = np.array([fit_machine(x[rows], labels[rows] == self.classes[a]) for a, b in self._pairs
                                   for rows in [np.isin(labels, [self.classes[a], self.classes[b]])]])

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs, and how surely it wins its closest one."""
        if not self._pairs:
            return self.classes[0], 1.0
        wins = 1 / (1 + np.exp(-3 * (self._machines[:, :-1] @ x + self._machines[:, -1])))
        votes = np.zeros((len(self.classes), len(self.classes)))
        for (a, b), p in zip(self._pairs, wins, strict=True):
            votes[a, b], votes[b, a] = p, 1 - p
        best = int(np.argmax((votes > 0.5).sum(axis=1) + votes.mean(axis=1)))
        return self.classes[best], float(np.delete(votes[best], best).min())


class LanguageModel:
    """Families first, then the languages of each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray, families: dict[str, tuple[str, ...]] = FAMILIES) -> None:
        family_of = {name: family for family, names in families.items() for name in names}
        family = np.array([family_of.get(name, name) for name in languages.tolist()])
        self._families = Discriminator(x, family)
        self._languages = {f: Discriminator(x[family == f], languages[family == f]) for f in self._families.classes}

    def predict(self, text: bytes) -> tuple[str, float]:
        x = features(text)
        family, sure = self._families.decide(x)
        language, surer = self._languages[family].decide(x)
        return language, sure * surer


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Fit on up to about ``sample`` documents per language, taken by the hash of doc_id; None without any.

    ``labelled`` has doc_id, text and lang.
    """
    counts = {r.lang: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return None
    every = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max(1, n // sample))]), F.col("lang"))
    chosen = labelled.where(F.col("lang").isNotNull() & (F.pmod(F.xxhash64("doc_id"), every) == 0) & has_letter(F.col("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([features(t.as_py()).astype("<f4").tobytes() for t in batch["text"]], pa.binary())], ["lang", "x"])

    rows = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(run, "lang string, x binary").collect()
    if not rows:
        return None
    return LanguageModel(np.array([np.frombuffer(r.x, "<f4") for r in rows], dtype=float), np.array([r.lang for r in rows]))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from its text alone.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) if t.is_valid and shared.value else (UNKNOWN, 0.0) for t in batch["text"]]
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    text = F.when(has_letter(F.col("text")), F.col("text").cast("binary"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
