"""Near-duplicate documents by SimHash fingerprints.

A document's words are cut into overlapping shingles, every shingle is
hashed, and each of the 64 fingerprint bits is the majority of that bit over
the hashes.  Documents whose fingerprints differ in few bits are linked.

Pigeonhole blocks find all links: with the 64 bits cut into ``b`` blocks, two
fingerprints that differ in at most ``r`` bits agree on at least ``b - r``
whole blocks.  Every fingerprint is therefore filed under each choice of
``b - r`` blocks, and only fingerprints filed together are compared.

Equal fingerprints are one row throughout.  Within a bucket a breadth-first
search writes only the links that hold a component together, never all pairs,
and a bucket that is too full is dealt again by finer keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from thermograph.llm.components import connected_components
from thermograph.operators.joins import materialize

HASH_SEED = 42
# Shingles hashed at a time, so that a very long text needs little memory.
_SLICE = 1 << 16
# Blocks per round; buckets that are too full for a round go to the next one.
BLOCK_ROUNDS = (6, 8, 12)
# Fingerprints compared in one task's bucket.
BUCKET_LIMIT = 20_000
# Runs up to this length are compared pair by pair, in one vector operation per distance.
_SHORT_RUN = 8


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _SLICE):
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + _SLICE].tolist(), ends[at:at + _SLICE].tolist(), strict=True)],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; bits is the fingerprint as a signed integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, bits long")


def _block_masks(blocks: int, radius: int) -> list[int]:
    """Masks of every choice of whole blocks on which close fingerprints may agree."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(choice) for choice in combinations(each, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(some: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Which of the pairs differ in at most ``radius`` bits."""
    return np.bitwise_count((some ^ others).view(np.uint64)) <= radius


def _spanning_links(bits: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that hold together the components of one bucket, as (index, indices)."""
    left, queue = np.arange(len(bits)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        one = queue.pop()
        near = _near(bits[left], bits[one], radius)
        if near.any():
            yield one, left[near]
            queue.extend(left[near])
            left = left[~near]


def _links_of_runs(bucket: np.ndarray, bits: np.ndarray, ids: np.ndarray, radius: int,
                   limit: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links among rows of equal bucket, sorted by it, and the rows of overfull buckets."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    ones, others, full = [], [], np.zeros(len(bucket), dtype=bool)
    short = np.repeat(sizes <= _SHORT_RUN, sizes)
    for step in range(1, _SHORT_RUN):
        near = np.flatnonzero((bucket[step:] == bucket[:-step]) & short[step:]
                              & _near(bits[step:], bits[:-step], radius))
        ones.append(ids[near])
        others.append(ids[near + step])
    for start, size in zip(starts[sizes > _SHORT_RUN], sizes[sizes > _SHORT_RUN], strict=True):
        if limit and size > limit:
            full[start:start + size] = True
            continue
        own = ids[start:start + size]
        for one, near in _spanning_links(bits[start:start + size], radius):
            ones.append(np.full(len(near), own[one]))
            others.append(own[near])
    return np.concatenate(ones), np.concatenate(others), full


def _link_buckets(rows: DataFrame, radius: int, limit: int | None) -> DataFrame:
    """Links (one, other) of rows that share a bucket; overfull buckets come back as rows with bits."""
    schema = "one long, other long, bits long, bucket long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[tuple]) -> pa.RecordBatch:
            bucket, bits, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
            one, other, full = _links_of_runs(bucket, bits, ids, radius, limit)
            none = pa.nulls(len(one), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(one), pa.array(ids[full])]),
                 pa.concat_arrays([pa.array(other), pa.nulls(int(full.sum()), pa.int64())]),
                 pa.concat_arrays([none, pa.array(bits[full])]),
                 pa.concat_arrays([none, pa.array(bucket[full])])], ["one", "other", "bits", "bucket"])

        held: list[tuple] = []  # the last bucket may go on in the next batch
        for batch in batches:
            now = tuple(batch[c].to_numpy() for c in ("bucket", "bits", "doc_id"))
            if not len(now[0]):
                continue
            last = int(np.searchsorted(now[0], now[0][-1]))
            if last or (held and held[-1][0][-1] != now[0][0]):
                yield links([*held, tuple(x[:last] for x in now)])
                held = []
            held.append(tuple(x[last:] for x in now))
        if held:
            yield links(held)

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def close_fingerprints(prints: DataFrame, radius: int, block_rounds: tuple[int, ...] = BLOCK_ROUNDS,
                       bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (one, other) that connect all fingerprints at most ``radius`` bits apart.

    ``prints`` has one row (doc_id, bits) per distinct fingerprint.  Not every
    close pair is listed, but every close pair is connected by listed links.
    """
    links, rows = None, prints.select("doc_id", "bits", F.lit(0).cast("long").alias("bucket"))
    for blocks in (b for b in block_rounds if b > radius):
        masks = _block_masks(blocks, radius)
        keys = F.array(*[F.xxhash64("bucket", F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
        filed = rows.select("doc_id", "bits", F.explode(keys).alias("bucket"))
        found = materialize(_link_buckets(filed, radius, bucket_limit if blocks != block_rounds[-1] else None))
        pairs = found.where("other is not null").select("one", "other")
        links = pairs if links is None else links.unionByName(pairs)
        rows = found.where("other is null").select(F.col("one").alias("doc_id"), "bits", "bucket")
        if rows.isEmpty():
            break
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                    block_rounds: tuple[int, ...] = BLOCK_ROUNDS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one
    row per input row: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id of the group, the document itself included.

    A null text counts as empty, and texts without words have fingerprint 0
    and are linked like any other.  A text shorter than a shingle is one
    shingle.  Repeated rows each come back.  A row without a doc_id joins the
    group of the documents with its very fingerprint; its component_id is null
    if no such document has an id.  ``block_rounds`` must hold a number above
    ``radius``.  An empty table gives an empty result.
    """
    each = materialize(fingerprint_documents(docs, shingle_words))
    prints = materialize(each.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    known = prints.where("doc_id is not null")
    groups = connected_components(close_fingerprints(known, radius, block_rounds, bucket_limit))
    labels = (prints.join(groups, F.col("doc_id") == F.col("node"), "left")
              .select(F.col("bits").alias("of"), F.coalesce("component", "doc_id").alias("component_id")))
    return (each.join(labels, F.col("bits") == F.col("of"))
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
