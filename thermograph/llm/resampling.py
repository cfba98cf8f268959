"""Importance resampling: draw documents so that the corpus comes to look like a target.

Runs of words fall into hashed buckets.  How much more frequent a bucket is in
the target than in the corpus is its gain, and the gains of a document's runs
add up to its weight.  Random numbers with a Gumbel distribution are added to
the weights; the documents with the highest sums are then a sample without
replacement in which each one's chance follows its weight.

The order comes from a distributed radix sort.  Each pass takes one digit of the
key, the lowest first.  Blocks of rows are sorted by the digit on their own and
keep equal digits in order; counts of digits by block then give every row its
place in the whole table, and rows move to the block of that place.  Blocks have
a fixed size, however often a key occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.shared_files import stored
from thermograph.operators.joins import materialize

BUCKETS = 10_000
DIGIT_BITS = 12
BLOCK_ROWS = 1 << 20  # rows sorted together in one task, 40 bytes each
_SLICE = 1 << 20  # bytes of a long text hashed at a time
# Everything in ASCII but letters and digits parts words; all other characters belong to them.
_WORDS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_SCORED = "doc_id long, n_features long, weight long, score long"


def word_runs(text: bytes | None, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """How many runs of up to ``longest`` words fall into each bucket, and the number of words."""
    text, at, last, n_words = (text or b"").translate(_WORDS), 0, [], 0
    counts = np.zeros(buckets, dtype=np.int64)
    while at < len(text):
        end = text.find(b" ", at + _SLICE) if len(text) > at + _SLICE else len(text)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        for size in range(1, longest + 1):
            words = last[len(last) - min(size - 1, len(last)):] + new
            runs = words if size == 1 else [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
            hashes = np.fromiter(map(crc32, runs), np.int64, len(runs))
            counts += np.bincount(hashes % buckets, minlength=buckets)
        n_words += len(new)
        last, at = (last + new)[-longest:], end
    return counts, n_words


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.col("text").cast("binary").alias("text"))


def count_buckets(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Runs of all texts in every bucket; only these sums reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += word_runs(text.as_py(), longest, buckets)[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in _texts(docs).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    n = len(corpus)
    s_all, t_all = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _noise(doc_id: int, seed: int) -> int:
    h = int(sha256(b"%d:%d" % (seed, doc_id)).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, drawable) of every row; drawable rows have an id and ``min_words`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                counts, words = word_runs(text.as_py(), longest, len(gains))
                weight = int(counts @ gains)
                score = weight if doc_id is None else weight + _noise(doc_id, seed)
                rows.append((doc_id, int(counts.sum()), weight, score, doc_id is not None and words >= min_words))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.bool_()], strict=True)],
                                             ["doc_id", "n_features", "weight", "score", "drawable"])

    return _texts(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(run, _SCORED + ", drawable boolean")


def _sorted_block(rows: pa.Table, block: int, digit: np.ndarray) -> pa.Table:
    """The rows with their block, their digit and their number among the rows of that digit before them."""
    order = np.argsort(digit, kind="stable")
    counts = np.bincount(digit)
    within = np.empty(len(digit), dtype=np.int64)
    within[order] = np.arange(len(digit)) - np.repeat(np.cumsum(counts) - counts, counts)
    for name, values in (("block", np.full(len(digit), block)), ("digit", digit), ("within", within)):
        rows = rows.append_column(name, pa.array(values, pa.int64()))
    return rows


def radix_ranks(rows: DataFrame, block_rows: int = BLOCK_ROWS, digit_bits: int = DIGIT_BITS) -> DataFrame:
    """``rows`` of ``score_documents`` with their place from 0, by score from the highest, then by doc_id."""
    ends = rows.agg(F.max("score"), F.min("score"), F.min("doc_id"), F.max("doc_id")).first()
    if ends[0] is None:
        return rows.withColumn("place", F.lit(0).cast("long"))
    high, low, first, last = (int(x) for x in ends)
    digits = [("doc_id", at) for at in range(0, max(1, (last - first).bit_length()), digit_bits)]
    digits += [("score", at) for at in range(0, (high - low).bit_length(), digit_bits)]

    def digit_of(table: pa.Table, number: int) -> np.ndarray:
        name, at = digits[number]
        values = table[name].to_numpy().astype(np.uint64)  # differences are right although these wrap around
        key = values - np.uint64(first % 2**64) if name == "doc_id" else np.uint64(high % 2**64) - values
        return (key >> np.uint64(at) & np.uint64((1 << digit_bits) - 1)).astype(np.int64)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            table = pa.Table.from_batches([batch])
            yield from _sorted_block(table, TaskContext.get().partitionId() << 32 | number, digit_of(table, 0)).to_batches()

    def by_digit(number: int) -> Callable[[pa.Table], pa.Table]:
        def sort_block(table: pa.Table) -> pa.Table:
            place = table["place"].to_numpy()
            table = table.select(columns).take(pa.array(np.argsort(place)))  # the places of a block are its rows without a gap
            return _sorted_block(table, int(place[0]) // block_rows, digit_of(table, number))

        return sort_block

    moved = _SCORED + ", block long, digit long, within long"
    columns = ["doc_id", "n_features", "weight", "score"]
    now = materialize(rows.select(columns).mapInArrow(begin, moved))
    for number in range(1, len(digits) + 1):
        counts = materialize(now.groupBy("block", "digit").agg(F.count("*").alias("n")))
        totals = {r.digit: r.n for r in counts.groupBy("digit").agg(F.sum("n").alias("n")).collect()}
        starts = np.cumsum([0, *[totals.get(d, 0) for d in range((1 << digit_bits) - 1)]]).tolist()
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        before = counts.select("block", "digit", (F.get(F.lit(starts), F.col("digit").cast("int"))
                                                  + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("before"))
        placed = now.join(before, ["block", "digit"]).select(*columns, (F.col("before") + F.col("within")).alias("place"))
        if number == len(digits):
            return placed
        blocks = placed.withColumn("to", F.expr(f"place div {block_rows}"))
        now = stored(blocks.groupBy("to").applyInArrow(by_digit(number), moved), "sorted_blocks")
    return now


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024, block_rows: int = BLOCK_ROWS, digit_bits: int = DIGIT_BITS) -> DataFrame:
    """Score every document and draw ``percent`` percent of those with ``min_words`` words.

    ``docs`` needs doc_id and text, ``target`` text.  Returns one row per input
    row: doc_id, n_features (runs of up to ``longest`` words), weight, score, and
    rank, which counts the drawn documents from 1 and is null for all others.
    Equal scores go by doc_id.  The same ``seed`` draws the same documents.

    A null or empty text has no runs and weight 0.  A row without a doc_id is
    never drawn.  Repeated rows each take part, with ranks in any order.  An
    empty target lowers frequent words and raises none; an empty table gives an
    empty result.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    scored = materialize(score_documents(docs, gains, longest, min_words, seed))
    able = scored.where("drawable")
    drawn = percent * able.count() // 100
    ranked = radix_ranks(able, block_rows, digit_bits).withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(scored.where("not drawable").withColumn("rank", F.lit(None).cast("long")).select(columns))


def drawn_documents(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns."""
    ids = resample(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(ids, docs["doc_id"] == F.col("drawn_id"), "left_semi")
