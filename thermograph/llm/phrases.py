"""Collocations: phrases whose words occur together more often than apart.

Words are numbered by frequency, so that the pairs of frequent words lie in a
few square tiles of the table of all pairs.  A task counts crowded tiles in a
dense array and everything else as a sorted list of cells.  The pairs found
often enough are numbered by frequency in turn: a phrase of three words is such
a pair and a word, counted in the same way, and so on to any length.  A phrase
can only be frequent if both of its phrases with one word fewer are, so that
few places are left to count at each length.

Numbers are sent to every task and therefore go to a fixed count of words and
of phrases of each length.  Where more are frequent, phrases with such a part
are counted by their text, so that the counts are exact at every size.  A bitmap
of fixed size marks the frequent phrases of one word fewer; it lets some others
pass, which the count then drops, but keeps the mass of rare phrases out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators.joins import materialize

UNKNOWN_LANG = "und"
# Numbered words, and numbered phrases of each length: about 200 MB in a worker.
RANKED = 1_000_000
_TILE = 1 << 10  # rows and columns of a tile
_CROWDED = _TILE * _TILE // 16  # pairs in a tile from which on a dense array is faster
_HELD_PAIRS = 1 << 21  # pairs that a task counts together
_HELD_PHRASES = 1 << 17  # phrases that a task counts together by their text
_MARKS = 1 << 28  # bits that mark frequent phrases: 32 MB
_SLICE = 1 << 20  # bytes of a long text split into words at a time
# Ends of pieces all become a full stop, which is no part of a word and so stands for itself.
_STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_PHRASES = "lang string, phrase binary, n long"


def _words(text: bytes | None) -> Iterator[list[bytes]]:
    """Lower-cased words of a text with a full stop at each end of a piece, some at a time."""
    text = (text or b"").lower().translate(_STOPS).replace(b".", b" . ")
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE) if len(text) > at + _SLICE else len(text)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class Ranks:
    """Numbers of frequent words, and of frequent phrases as pairs (shorter phrase, last word)."""

    def __init__(self, langs: list[str], words: list[bytes], complete: bool) -> None:
        self.langs, self.words = langs, words
        self.pairs: list[np.ndarray] = []
        self.complete = complete  # no frequent phrase of the latest length is without a number
        self.marks = np.zeros(0, np.uint8)  # bitmap of the latest length's frequent phrases, if some have no number

    def add(self, pairs: np.ndarray, complete: bool) -> None:
        self.pairs.append(pairs)
        self.complete = complete

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("langs", "words", "pairs", "complete", "marks")}

    @cached_property
    def _numbers(self) -> dict[str, dict[bytes, int]]:
        out: dict[str, dict[bytes, int]] = {lang: {b".": -2} for lang in set(self.langs)}
        for i, (lang, word) in enumerate(zip(self.langs, self.words, strict=True)):
            out[lang][word] = i
        return out

    @cached_property
    def _sorted(self) -> list[tuple[np.ndarray, np.ndarray]]:
        orders = [np.argsort(p) for p in self.pairs]
        return [(p[order], order) for p, order in zip(self.pairs, orders, strict=True)]

    def of_words(self, text: bytes | None, lang: str) -> np.ndarray:
        """Number of every word; -1 for words without one, -2 for ends of pieces."""
        numbers = self._numbers.get(lang, {b".": -2})
        parts = [np.fromiter((numbers.get(w, -1) for w in words), np.int64, len(words)) for words in _words(text)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def of_phrases(self, words: np.ndarray) -> np.ndarray:
        """Number of the longest numbered kind of phrase that starts at every word, or -1."""
        found = words
        for length, (pairs, order) in enumerate(self._sorted, 2):
            key = (found[:-1] << 32) | words[length - 1:]
            at = np.minimum(np.searchsorted(pairs, key), max(0, len(pairs) - 1))
            good = (found[:-1] >= 0) & (words[length - 1:] >= 0) & (pairs[at] == key if len(pairs) else False)
            found = np.where(good, order[at] if len(pairs) else -1, -1)
        return found

    def text(self, pair: int, length: int) -> tuple[str, bytes]:
        """Language and text of a phrase, given as its pair."""
        shorter, last = pair >> 32, pair & 0xFFFFFFFF
        if length == 2:
            return self.langs[last], self.words[shorter] + b" " + self.words[last]
        return self.langs[last], self.text(int(self.pairs[length - 3][shorter]), length - 1)[1] + b" " + self.words[last]


def _count_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    tile = pairs >> 42 << 22 | (pairs & 0xFFFFFFFF) >> 10
    leading = (pairs >> 42 < 4) & ((pairs & 0xFFFFFFFF) >> 10 < 4)
    number = (tile >> 22 << 2 | tile & 3)[leading]
    crowded = np.flatnonzero(np.bincount(number, minlength=16) >= _CROWDED)
    found, left = [], np.ones(len(pairs), dtype=bool)
    for one in crowded.tolist():
        row, column = one >> 2, one & 3
        inside = tile == (row << 22 | column)
        cells = pairs[inside]
        counts = np.bincount((cells >> 32 & _TILE - 1) << 10 | cells & _TILE - 1, minlength=_TILE * _TILE)
        cell = np.flatnonzero(counts)
        found.append(((row << 10 | cell >> 10) << 32 | column << 10 | cell & _TILE - 1, counts[cell]))
        left &= ~inside
    found.append(np.unique(pairs[left], return_counts=True))
    keys, counts = zip(*found, strict=True)
    return np.concatenate(keys), np.concatenate(counts)


def _blob(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Pairs in order and their counts, lowest bytes first, then the second bytes and so on, which compresses well."""
    order = np.argsort(pairs)
    return b"".join(x[order].astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes() for x, width in ((pairs, 8), (counts, 4)))


def _from_blob(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(blob) // 12
    rows = np.zeros((2, 8, n), np.uint8)
    rows.reshape(16, n)[:12] = np.frombuffer(blob, np.uint8).reshape(12, n)
    return tuple(np.ascontiguousarray(x.T).view("<i8").reshape(n) for x in rows)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANG)).alias("lang"), F.col("text").cast("binary").alias("text"))


def _counted(rows: list[tuple[str, bytes | None, int]]) -> pa.RecordBatch:
    lang, phrase, n = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()), pa.array(n, pa.int64())],
                                      ["lang", "phrase", "n"])


def _each(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes | None]]:
    return ((lang.as_py(), text.as_py()) for lang, text in zip(batch["lang"], batch["text"], strict=True))


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, n) of every word, and of all words together as the phrase null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, text in _each(batch):
                own = counts.setdefault(lang, Counter())
                for words in _words(text):
                    own.update(words)
            rows = []
            for lang, own in counts.items():
                own.pop(b".", None)
                rows += [(lang, None, own.total()), *[(lang, word, n) for word, n in own.items()]]
            yield _counted(rows)

    return texts.mapInArrow(run, _PHRASES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _count_ranked(texts: DataFrame, ranks: Ranks, length: int, min_count: int) -> DataFrame:
    """Frequent phrases made of numbered ones: (lang, phrase, n, pair)."""
    shared = texts.sparkSession.sparkContext.broadcast(ranks)
    parts = 4 * texts.rdd.getNumPartitions()

    def dealt(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = _count_pairs(np.concatenate(held) if held else np.zeros(0, np.int64))
        part = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
        rows = [(p, _blob(pairs[order[a:b]], counts[order[a:b]])) for p, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
        number, data = zip(*rows, strict=True) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(data, pa.binary())], ["part", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, text in _each(batch):
                words = shared.value.of_words(text, lang)
                shorter = shared.value.of_phrases(words)
                at = np.flatnonzero((shorter[:-1] >= 0) & (shorter[1:] >= 0))
                held.append(shorter[at] << 32 | words[at + length - 1])
                size += len(at)
                if size >= _HELD_PAIRS:
                    yield dealt(held)
                    held, size = [], 0
        yield dealt(held)

    def add_up(table: pa.Table) -> pa.Table:
        pairs, counts = (np.concatenate(x) for x in zip(*(_from_blob(b.as_py()) for b in table["data"]), strict=True))
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
        counts = np.add.reduceat(counts, first)
        often = counts >= min_count
        pairs, counts = pairs[first][often], counts[often]
        batch = _counted([(*shared.value.text(p, length), n) for p, n in zip(pairs.tolist(), counts.tolist(), strict=True)])
        return pa.Table.from_batches([batch]).append_column("pair", pa.array(pairs, pa.int64()))

    return texts.mapInArrow(run, "part int, data binary").groupBy("part").applyInArrow(add_up, _PHRASES + ", pair long")


def _mark(words: list[bytes], lang: str, length: int) -> np.ndarray:
    """Place in the bitmap of the phrase of ``length`` words that starts at every word."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    places = np.full(max(0, len(words) - length + 1), crc32(lang.encode()), np.uint64)
    for i in range(length):
        places = (places ^ hashes[i:i + len(places)]) * np.uint64(0x9E3779B97F4A7C15)
        places ^= places >> np.uint64(32)
    return (places % np.uint64(_MARKS)).astype(np.int64)


def _marked(found: DataFrame, length: int) -> np.ndarray:
    """Bitmap of the phrases found, all of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [_mark(phrase.as_py().split(b" "), lang.as_py(), length) for lang, phrase in zip(batch["lang"], batch["phrase"], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places) if places else [], pa.int64())], ["place"])

    places = found.select("lang", "phrase").mapInArrow(run, "place long")
    parts = places.groupBy((F.col("place") / 32768).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")).toArrow()
    marks = np.zeros(_MARKS // 8, np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"], strict=True):
        marks[part * 4096:(part + 1) * 4096] = np.frombuffer(bits.as_py(), np.uint8)
    return marks


def _sent_others(texts: DataFrame, ranks: Ranks, length: int) -> DataFrame:
    """Phrases that hold a part without a number and can be frequent, with their counts in some texts."""
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, counts = shared.value.marks, Counter()
        for batch in batches:
            for lang, text in _each(batch):
                known = shared.value.of_phrases(shared.value.of_words(text, lang)) >= 0
                words = [w for some in _words(text) for w in some]
                place = _mark(words, lang, length - 1)
                often = marks[place >> 3] >> (place & 7) & 1 > 0
                for i in np.flatnonzero(often[:-1] & often[1:] & ~(known[:-1] & known[1:])).tolist():
                    if b"." not in (phrase := words[i:i + length]):
                        counts[lang, b" ".join(phrase)] += 1
                if len(counts) >= _HELD_PHRASES:
                    yield _counted([(*key, n) for key, n in counts.items()])
                    counts.clear()
        yield _counted([(*key, n) for key, n in counts.items()])

    return texts.mapInArrow(run, _PHRASES)


def _count_others(texts: DataFrame, ranks: Ranks, length: int, min_count: int) -> DataFrame:
    """Frequent phrases that hold a part without a number, counted by their text."""
    return (_sent_others(texts, ranks, length).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).withColumn("pair", F.lit(None).cast("long")))


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, ranked: int = RANKED) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``max_words`` words found at least ``min_count`` times.

    The number of all words of a language comes as the phrase null with 0 words.
    """
    texts = _texts(docs)
    words = materialize(count_words(texts).where(F.col("phrase").isNull() | (F.col("n") >= min_count)))
    numbered = words.where("phrase is not null").orderBy(F.desc("n"), "lang", "phrase").limit(ranked).toArrow()
    ranks = Ranks(numbered["lang"].to_pylist(), numbered["phrase"].to_pylist(),
                  len(numbered) < ranked or words.where("phrase is not null").count() == ranked)
    if not ranks.complete:
        ranks.marks = _marked(words.where("phrase is not null"), 1)
    found = words.select("*", F.when(F.col("phrase").isNull(), 0).otherwise(1).alias("words"))
    for length in range(2, max_words + 1):
        now = _count_ranked(texts, ranks, length, min_count)
        if not ranks.complete:
            now = now.unionByName(_count_others(texts, ranks, length, min_count))
        now = materialize(now)
        found = found.unionByName(now.select("lang", "phrase", "n", F.lit(length).alias("words")))
        if length < max_words:
            top = now.where("pair is not null").orderBy(F.desc("n"), "pair").limit(ranked).select("pair").toArrow()
            ranks.add(top["pair"].to_numpy(), ranks.complete and now.count() == len(top))
            if not ranks.complete:
                ranks.marks = _marked(now, length)
    return found.select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "n")


def _part(words: str, start: str, length: str) -> F.Column:
    return F.expr(f"array_join(slice({words}, {start}, {length}), ' ')")


def score_phrases(found: DataFrame, covered_percent: int = 50) -> DataFrame:
    """Scores of the phrases of two and more words among ``frequent_phrases``.

    A phrase a is cut in two in every way; with l and r the counts of the first
    and second part, the cut scores floor(1,000,000 * a * a / (l * r)), and the
    lowest score counts, the first of equal ones.  Phrases of whose occurrences at least
    ``covered_percent`` percent lie in one longer phrase are left out.
    Returns lang, phrase, a, l, r and score.
    """
    counts = found.where("words > 0").select("lang", "phrase", "n")
    many = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = many.select("lang", "phrase", "a", "w", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", _part("w", "1", "k").alias("first"), _part("w", "k + 1", "words - k").alias("rest"))
    parts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    # Counts below 10^15 keep both products within the 38 digits of a decimal.
    exact = F.expr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = parts.withColumn("score", exact).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    longer = (many.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, ranked: int = RANKED) -> DataFrame:
    """The ``top`` collocations of every language: lang, rank, phrase, a, l, r, n (all words of the language) and score.

    ``docs`` needs text and lang; other columns are ignored.  Letters A-Z count
    as lower-case.  Words are divided by spaces and tabs, and a phrase never
    runs over a line break or one of ``.,;:!?``.  See ``score_phrases`` for the
    score; equal scores go by a, then by phrase.

    A null text has no word, and a null lang is ``und``.  Repeated rows count
    each time.  An empty table gives an empty result.
    """
    found = frequent_phrases(docs, max_words, min_count, ranked)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # Each task keeps its own best before any are brought together by language.
    best = score_phrases(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(found.where("words = 0").select("lang", "n"), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
