"""Removal of long byte strings that an earlier document already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller doc_id.  The strings are found by prefix doubling:
positions are ranked by a short prefix, then by the pair of that rank and the
rank at a growing offset, and a position leaves as soon as its rank is unique
or its prefix has reached ``length``.

Sorting every position of a corpus would write many times its size, so the
doubling starts from anchors.  Every string of ``length`` bytes has one
anchor, the place of its smallest 16-byte hash; equal strings have it at the
same place, and neighbouring strings share it, so that one position in about
eighteen is ranked instead of all.

1. Anchors are ranked by their 16 bytes.  The stretch of text whose strings
   share an anchor is ranked with it, and a stretch that an earlier document
   repeats in full is settled at once.
2. Of the rest, anchors stay whose pair with the rank of the next, or of the
   previous, bytes recurs; these bytes make up half of what is missing.
3. Every string around those anchors is ranked in full.  Their text is stored
   once; where they are many, they are ranked in several rounds, so that what
   a round sends stays below the size of the text.

Anchors together take more disk than the stored texts, so they are ranked in
rounds too, each with its share of the ranks.

Tasks send columns of numbers, dealt by hash, and send a stretch or string at
most once per batch: what its other documents there lose is known at once.
Anchors whose 16 bytes a sample finds in many documents skip steps 1 and 2,
since their stretches may all differ.  So a passage in a third of all documents
burdens no task, whatever surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.llm.shared_files import short_lived_shuffles, small_batches
from thermograph.operators.joins import materialize

_GRAM = 16
SLICE_BYTES = 1 << 18  # bytes hashed together, which bounds a task's memory
HELD_ANCHORS = 300_000  # anchors that a task keeps before it sends them, at 33 bytes each
# Ranges of this many bytes at most are sent to every task; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
# Anchors in at least this share of the documents, or in so many of them, are ranked string by string.  They are
# found in a sample, of which they must be in COMMON_LEAST documents.
COMMON_SHARE, COMMON_ROWS, COMMON_LEAST, SAMPLE = 0.01, 1_000_000, 20, 0.01
# Rounds in which anchors are ranked.  Each finds all anchors anew, which costs time, and sends its share of them.
ANCHOR_ROUNDS = 2
# Bytes of text for each string that a round ranks, about the bytes that a string takes when it is sent.
ROUND_SHARE = 24
# Ranges are dealt to so many parts at most, or to an eighth of the others' parts: they are far smaller than what is
# ranked, and in as many parts each range would be stored on its own.
RANGE_PARTS = 256
_BLOBS = "kind int, part int, data binary"
_SEND, _COVER, _OPEN, _TEXT = range(4)

_U = np.uint64
_M1, _M2, _M3 = _U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F), _U(0x165667B19E3779F9)
# An odd factor and its inverse modulo 2^64.
_BASE, _INVERSE = _U(0xD6E8FEB86659FD93), _U(pow(0xD6E8FEB86659FD93, -1, 1 << 64))

# Rank, stretch, bytes before and after, document, first string, number of further strings.
_ANCHORS = ("u8", "u8", "u2", "u2", "i8", "u4", "u1")
_RANGES = ("i8", "u4", "u4")  # document, from, to
_STRINGS = ("u8", "u4", "i8", "u4")  # rank, second hash, document, start

Columns = list[np.ndarray]


def _to_blob(columns: Columns, types: tuple[str, ...]) -> bytes:
    """Columns one after the other, each by its lowest bytes, its second bytes and so on, which compresses well."""
    return b"".join(c.astype(t).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, t in zip(columns, types, strict=True))


def _from_blobs(blobs: list[bytes], types: tuple[str, ...]) -> Columns:
    width, parts = sum(np.dtype(t).itemsize for t in types), []
    for blob in blobs:
        at, n, columns = 0, len(blob) // width, []
        for t in types:
            size = np.dtype(t).itemsize
            columns.append(np.frombuffer(blob, np.uint8, n * size, at).reshape(size, n).T.copy().view(t).reshape(n))
            at += n * size
        parts.append(columns)
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, t) for t in types]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _M3
    return x ^ (x >> _U(29))


def _powers(factor: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, factor, dtype=_U)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


class _Slice:
    """Some texts in a row, with hashes of any substring."""

    def __init__(self, data: bytes) -> None:
        self.size = len(data)
        self._bytes = data + bytes(32)
        values = _mix((np.frombuffer(data, np.uint8).astype(_U) + _U(1)) * _M1)
        self._sums = np.concatenate([np.zeros(1, _U), np.cumsum(values * _powers(_BASE, self.size), dtype=_U)])
        self._inverse = _powers(_INVERSE, self.size + 1)

    def grams(self) -> np.ndarray:
        """Hash of the 16 bytes from every position on."""
        words = np.ndarray((self.size + 8,), "<u8", self._bytes, strides=(1,))
        return _mix(words[: self.size] * _M1 + _mix(words[8:] * _M2))

    def second_hashes(self, start: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every start on, made in another way than ``hashes``."""
        grams, out = self.grams(), np.zeros(len(start), dtype=_U)
        for at in [*range(0, length - _GRAM, _GRAM), length - _GRAM]:
            out = _mix(out * _M1 + grams[start + at])
        return out >> _U(32)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(_U) * _M2)


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Least key of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    return keys


def _sliced(batch: pa.RecordBatch, length: int, slice_bytes: int) -> Iterator[tuple[_Slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in slices: the slice, and each text's start in it, doc_id and offset in the document.

    A text longer than a slice is cut so that every string of ``length`` bytes lies whole in one part.
    """
    parts, size = [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
        text = text.as_py() or b""
        for at in range(0, max(1, len(text) - length + 1), slice_bytes):
            part = text[at:at + slice_bytes + length - 1]
            parts.append((part, doc_id, at))
            size += len(part)
            if size >= slice_bytes:
                yield _together(parts)
                parts, size = [], 0
    if size:
        yield _together(parts)


def _together(parts: list[tuple[bytes, int, int]]) -> tuple[_Slice, np.ndarray, np.ndarray, np.ndarray]:
    texts, ids, offsets = zip(*parts, strict=True)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return _Slice(b"".join(texts)), starts, np.array(ids, dtype=np.int64), np.array(offsets, dtype=np.int64)


def _anchors(cut: _Slice, starts: np.ndarray, ids: np.ndarray, offsets: np.ndarray, length: int) -> Columns:
    """One row per anchor; strings that share it start at ``first`` to ``first + more``."""
    if cut.size < length:
        return [np.zeros(0, t) for t in _ANCHORS]
    grams = cut.grams()
    places = np.arange(cut.size, dtype=_U)
    least = _smallest((grams >> _U(32) << _U(32)) | places, length - _GRAM + 1)[: cut.size - length + 1]
    whole = np.zeros(cut.size + 1, dtype=np.int32)  # strings must not run over the end of their text
    np.add.at(whole, starts[:-1], 1)
    np.add.at(whole, np.maximum(starts[1:] - length + 1, starts[:-1]), -1)
    string = np.flatnonzero(np.cumsum(whole)[: len(least)] > 0)
    if not len(string):
        return [np.zeros(0, t) for t in _ANCHORS]
    anchor = (least[string] & _U(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    first, last, anchor = string[new], string[np.r_[new[1:] - 1, len(string) - 1]], anchor[new]
    text = np.searchsorted(starts, anchor, side="right") - 1
    half = -(-(length - _GRAM) // 2)
    before, after = anchor - half, anchor + _GRAM + half
    left = np.where(before >= starts[text], cut.hashes(np.maximum(before, 0), anchor) >> _U(48) | _U(1), _U(0))
    right = np.where(after <= starts[text + 1],
                     cut.hashes(anchor + _GRAM, np.minimum(after, cut.size)) >> _U(48) | _U(1), _U(0))
    columns = [grams[anchor], cut.hashes(first, last + length), left, right, ids[text], first - starts[text] + offsets[text], last - first]
    return [c.astype(t) for c, t in zip(columns, _ANCHORS, strict=True)]


def _first_of_each(keys: Columns, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by keys and document, and in that order the smallest document with the same keys."""
    order = np.lexsort((doc, *reversed(keys)))
    new = np.r_[True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)][: len(order)]
    return order, doc[order][new][np.cumsum(new) - 1]


def _dealt(kind: int, key: np.ndarray, columns: Columns, types: tuple[str, ...], parts: int) -> list[tuple]:
    """Rows (kind, part, data) of the columns, dealt by ``key``."""
    if types == _RANGES:
        parts = min(parts, max(RANGE_PARTS, parts // 8))
    part = (_mix(key.astype(_U) * _M1) % _U(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    columns = [c[order] for c in columns]
    return [(kind, p, _to_blob([c[a:b] for c in columns], types))
            for p, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kind, part, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(kind, pa.int32()), pa.array(part, pa.int32()), pa.array(data, pa.binary())],
                                      ["kind", "part", "data"])


def _kinds(table: pa.Table) -> dict[int, list[bytes]]:
    found: dict[int, list[bytes]] = {k: [] for k in range(4)}
    for kind, data in zip(table["kind"].to_pylist(), table["data"], strict=True):
        found[kind].append(data.as_py())
    return found


def _shared_side(rank: np.ndarray, side: np.ndarray, stretch: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Anchors whose rank and neighbouring bytes recur in another stretch of another document."""
    order = np.lexsort((side, rank))
    r, s, c, d = rank[order], side[order], stretch[order], doc[order]
    new = np.flatnonzero(np.r_[True, (r[1:] != r[:-1]) | (s[1:] != s[:-1])])
    differ = ((np.minimum.reduceat(c, new) != np.maximum.reduceat(c, new))
              & (np.minimum.reduceat(d, new) != np.maximum.reduceat(d, new)))
    out = np.zeros(len(rank), dtype=bool)
    out[order] = np.repeat(differ, np.diff(np.r_[new, len(r)])) & (s > 0)
    return out


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Columns:
    """Ranges without overlap or touch, sorted by document and start."""
    if not len(doc):
        return [doc, start, end]
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    number = np.cumsum(np.r_[0, doc[1:] != doc[:-1]])
    reach = np.maximum.accumulate(end + (number << 33)) - (number << 33)
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])]
    first = np.flatnonzero(new)
    return [doc[first], start[first], reach[np.r_[first[1:] - 1, len(doc) - 1]]]


def _common_ranks(docs: DataFrame, length: int, slice_bytes: int) -> np.ndarray:
    """Sorted ranks of anchors that many documents share; their number is bounded by the anchors of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in _sliced(batch, length, slice_bytes):
                rank, _, _, _, doc, _, _ = _anchors(*cut, length)
                order = np.lexsort((doc, rank))
                rank, doc = rank[order], doc[order]
                new = np.r_[True, (rank[1:] != rank[:-1]) | (doc[1:] != doc[:-1])][: len(rank)]
                ranks, count = np.unique(rank[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(ranks.view(np.int64)), pa.array(count)], ["rank", "n"])

    least = max(COMMON_LEAST, SAMPLE * min(COMMON_SHARE * docs.count(), COMMON_ROWS))
    counts = docs.sample(SAMPLE, seed=1).mapInArrow(run, "rank long, n long").groupBy("rank").agg(F.sum("n").alias("n"))
    ranks = [r["rank"] for r in counts.where(F.col("n") >= least).collect()]
    return np.sort(np.array(ranks, dtype=np.int64).view(_U))


def _held(anchors: Iterator[Columns]) -> Iterator[Columns]:
    """Columns of up to about ``HELD_ANCHORS`` anchors together."""
    found, size = [], 0
    for columns in anchors:
        found.append(columns)
        size += len(columns[0])
        if size >= HELD_ANCHORS:
            yield [np.concatenate(c) for c in zip(*found, strict=True)]
            found, size = [], 0
    if found:
        yield [np.concatenate(c) for c in zip(*found, strict=True)]


def _of_round(rank: np.ndarray, number: int, rounds: int) -> np.ndarray:
    """Places of the ranks that one of the rounds settles; equal ranks are in one round."""
    return np.flatnonzero((rank >> _U(32)) % _U(rounds) == number)


def _find_anchors(docs: DataFrame, length: int, parts: int, slice_bytes: int, common: np.ndarray,
                  number: int = 0, rounds: int = 1) -> DataFrame:
    """First ranking of a round's anchors; what a batch can settle on its own goes out as ranges, as do the strings around common anchors."""

    def rows(columns: Columns) -> pa.RecordBatch:
        rank, stretch, _, _, doc, first, more = columns
        order, low = _first_of_each([rank, stretch], doc)
        again = np.zeros(len(doc), dtype=bool)
        again[order] = doc[order] > low
        del order, low
        end = first.astype(np.int64) + more
        cover = _merged(doc[again], first[again], end[again] + length)
        out = _dealt(_COVER, cover[0], cover, _RANGES, parts)
        often = np.isin(rank, common)
        still, send = often & ~again, ~often & ~again
        out += _dealt(_OPEN, doc[still], [doc[still], first[still], end[still] + 1], _RANGES, parts)
        return _batch(out + _dealt(_SEND, rank[send], [c[send] for c in columns], _ANCHORS, parts))

    def found(cut: tuple[_Slice, np.ndarray, np.ndarray, np.ndarray]) -> Columns:
        columns = _anchors(*cut, length)
        now = _of_round(columns[0], number, rounds)
        return [c[now] for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(rows, _held(found(cut) for batch in batches for cut in _sliced(batch, length, slice_bytes)))

    return docs.mapInArrow(run, _BLOBS)


def _passed_on(kinds: dict[int, list[bytes]], parts: int) -> list[tuple]:
    """Rows of the ranges that were known before, dealt by document."""
    rows = []
    for kind in (_COVER, _OPEN):
        for blob in kinds[kind]:
            ranges = _from_blobs([blob], _RANGES)
            rows += _dealt(kind, ranges[0], ranges, _RANGES, parts)
    return rows


def _settle_anchors(sent: DataFrame, length: int, parts: int) -> DataFrame:
    """Ranges that earlier documents repeat in full, and stretches whose strings must be ranked one by one."""

    def settle(table: pa.Table) -> pa.Table:
        kinds = _kinds(table)
        rank, stretch, left, right, doc, first, more = columns = _from_blobs(kinds[_SEND], _ANCHORS)
        rows = []
        if len(rank):
            order, low = _first_of_each([rank, stretch], doc)
            rank, stretch, left, right, doc, first, more = columns = [c[order] for c in columns]
            again = doc > low
            rows = _dealt(_COVER, doc[again], [doc[again], first[again], first[again] + more[again] + length], _RANGES, parts)
            rank, stretch, left, right, doc, first, more = (c[~again] for c in columns)
            still = _shared_side(rank, left, stretch, doc) | _shared_side(rank, right, stretch, doc)
            rows += _dealt(_OPEN, doc[still], [doc[still], first[still], first[still] + more[still] + 1], _RANGES, parts)
        rows += _passed_on(kinds, parts)
        return pa.Table.from_batches([_batch(rows)])

    return sent.groupBy("part").applyInArrow(settle, _BLOBS)


def _by_document(ranges: DataFrame) -> DataFrame:
    """(doc_id, kind, ranges, size): the merged ranges of each document as pairs of numbers, and their length together."""

    def merge(table: pa.Table) -> pa.Table:
        out = []
        for kind, blobs in _kinds(table).items():
            doc, start, end = _merged(*_from_blobs(blobs, _RANGES))
            if not len(doc):
                continue
            new = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
            pairs = np.stack([start, end], axis=1).astype("<u4")
            sizes = np.add.reduceat(end - start, new)
            out += [(int(doc[a]), kind, pairs[a:b].tobytes(), int(n)) for a, b, n in zip(new, [*new[1:], len(doc)], sizes, strict=True)]
        ids, kinds, data, sizes = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.table([pa.array(ids, pa.int64()), pa.array(kinds, pa.int32()), pa.array(data, pa.binary()), pa.array(sizes, pa.int64())],
                        ["doc_id", "kind", "ranges", "size"])

    return ranges.groupBy("part").applyInArrow(merge, "doc_id long, kind int, ranges binary, size long")


def _with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Attach each document's ranges; they are sent to all tasks only while they are small."""
    ranges = ranges.select(F.col("doc_id").alias("of"), "ranges")
    size = ranges.agg(F.sum(F.length("ranges") + 64)).first()[0] or 0
    # Ranges are looked up in a table, since sorting the texts could write them to disk once more.
    ranges = ranges.hint("broadcast" if size <= BROADCAST_BYTES else "shuffle_hash")
    return docs.join(ranges, F.col("doc_id") == F.col("of"), how).drop("of")


def _open_texts(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, places, text): the text of all strings that start in a document's ranges, and each piece's start and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, texts = [], []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                text = text.as_py() or b""
                pieces = [(a, text[a:b + length - 1]) for a, b in np.frombuffer(ranges.as_py(), "<u4").reshape(-1, 2).tolist()]
                pieces = [(a, piece) for a, piece in pieces if len(piece) >= length]
                places.append(np.array([(a, len(piece)) for a, piece in pieces], "<u4").tobytes())
                texts.append(b"".join(piece for _, piece in pieces))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(places, pa.binary()), pa.array(texts, pa.binary())],
                                             ["doc_id", "places", "text"])

    return docs.select("doc_id", "text", "ranges").mapInArrow(run, "doc_id long, places binary, text binary")


def _rank_strings(texts: DataFrame, length: int, parts: int, number: int, rounds: int) -> DataFrame:
    """Rank the strings of one of the rounds among those in ``texts``; returns ranges that earlier documents hold."""

    def split(columns: Columns) -> tuple[Columns, Columns]:
        """Ranges that a smaller document repeats, and the strings of the smallest documents."""
        order, low = _first_of_each(columns[:2], columns[2])
        rank, second, doc, start = (c[order] for c in columns)
        again = doc > low
        return _merged(doc[again], start[again], start[again] + length), [c[~again] for c in (rank, second, doc, start)]

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"], strict=True):
                text, at = text.as_py(), 0
                for start, size in np.frombuffer(places.as_py(), "<u4").reshape(-1, 2).tolist():
                    found.append((text[at:at + size], doc_id, start))
                    at += size
            for at in range(0, len(found), 1 << 14):
                cut, starts, ids, offsets = _together(found[at:at + (1 << 14)])
                counts = np.diff(starts) - length + 1
                text = np.repeat(np.arange(len(ids)), counts)
                inner = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = starts[text] + inner
                rank = cut.hashes(start, start + length)
                now = _of_round(rank, number, rounds)
                text, inner, start = text[now], inner[now], start[now]
                cover, left = split([rank[now], cut.second_hashes(start, length), ids[text], offsets[text] + inner])
                yield _batch(_dealt(_COVER, cover[0], cover, _RANGES, parts) + _dealt(_SEND, left[0], left, _STRINGS, parts))

    def settle(table: pa.Table) -> pa.Table:
        kinds = _kinds(table)
        cover, _ = split(_from_blobs(kinds[_SEND], _STRINGS))
        return pa.Table.from_batches([_batch(_dealt(_COVER, cover[0], cover, _RANGES, parts) + _passed_on(kinds, parts))])

    return texts.mapInArrow(strings, _BLOBS).groupBy("part").applyInArrow(settle, _BLOBS)


def repeated_ranges(docs: DataFrame, length: int = 50, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(doc_id, ranges) of every document with bytes to remove; ``docs`` has doc_id and text as bytes."""
    if length < 2 * _GRAM + 2:
        raise ValueError(f"length must be at least {2 * _GRAM + 2}")
    docs = docs.where("doc_id is not null")
    parts = 4 * docs.rdd.getNumPartitions()
    common = _common_ranks(docs, length, slice_bytes)
    settled = [materialize(_settle_anchors(_find_anchors(docs, length, parts, slice_bytes, common, number, ANCHOR_ROUNDS), length, parts))
               for number in range(ANCHOR_ROUNDS)]
    first = materialize(_by_document(reduce(DataFrame.unionByName, settled)))
    still = first.where(F.col("kind") == _OPEN)
    texts = materialize(_open_texts(_with_ranges(docs, still, "inner"), length))
    strings, size = still.agg(F.sum("size")).first()[0] or 0, docs.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = -(-strings * ROUND_SHARE // max(size, 1)) or 1
    ranked = [materialize(_rank_strings(texts, length, parts, number, rounds)) for number in range(rounds)]
    more = _by_document(reduce(DataFrame.unionByName, ranked))
    both = first.where(F.col("kind") == _COVER).unionByName(more)
    return both.groupBy("doc_id").agg(F.array_join(F.collect_list(F.hex("ranges")), "").alias("ranges")).select(
        "doc_id", F.unhex("ranges").alias("ranges"))


def _stored_ranges(texts: DataFrame, length: int, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    # Anchors, strings and texts are shuffled one after the other, and the disk need only hold one of them.
    with small_batches(texts.sparkSession), short_lived_shuffles(texts.sparkSession):
        return materialize(repeated_ranges(texts, length, slice_bytes))


def remove_repeats(docs: DataFrame, length: int = 50, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Cut from every text the bytes that lie in a string of ``length`` bytes of an earlier document.

    ``docs`` needs doc_id and text.  Returns, for every input row, doc_id,
    kept (the remaining bytes in a row), n_bytes, n_removed and n_spans, the
    number of removed runs.  Overlaps count, and strings are judged on the
    input, not on what is left.  A null text counts as empty.  A row without
    a doc_id is neither earlier nor later than others and stays whole.  Rows
    with one doc_id are the same document: none is earlier than the other,
    and what is cut from one is cut at the same places from all.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = _stored_ranges(texts, length, slice_bytes)
    cut = _with_ranges(texts, found, "left").select("doc_id", _cut("text", "ranges").alias("cut"))
    return cut.select("doc_id", "cut.*")


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with all its columns, and with what ``remove_repeats`` keeps as its text.

    A character that is cut in part goes as a whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = _stored_ranges(texts, length)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*docs.columns).alias("row"))
    cut = _with_ranges(rows, found, "left")
    text = (F.when(F.col("ranges").isNull(), F.col("row.text"))
            .otherwise(_cut_text(F.col("row.text").cast("binary"), F.col("ranges"))))
    return cut.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _remaining(text: bytes, ranges: bytes) -> tuple[list[bytes], int]:
    """The pieces of the text between its ranges, and how many ranges that were."""
    pairs = np.frombuffer(ranges, "<u4").reshape(-1, 2).astype(np.int64)
    _, start, end = _merged(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
    edges = [0, *np.minimum(np.stack([start, end], axis=1).ravel(), len(text)).tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)], int((start < len(text)).sum())


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), *[
    T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]]))
def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, ranges, strict=True):
        text = text.as_py() or b""
        pieces, spans = _remaining(text, own.as_py() or b"")
        kept = b"".join(pieces)
        rows.append((kept, len(text), len(text) - len(kept), spans))
    kept, *numbers = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *[pa.array(n, pa.int64()) for n in numbers]],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


@F.arrow_udf(T.StringType())
def _cut_text(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    # Pieces are decoded one by one, so that the ends of two cut characters never make a new one.
    return pa.array(["".join(piece.decode(errors="ignore") for piece in _remaining(text.as_py() or b"", own.as_py() or b"")[0])
                     for text, own in zip(texts, ranges, strict=True)], pa.string())
