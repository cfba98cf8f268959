"""Token ids of a corpus in compact binary files.

A file holds the ids of a range of documents in one array, in ascending
doc_id order.  Where documents begin is an Elias-Fano sequence: the low bits
of every offset are stored as they are, the high bits as a bit string with
one set bit per document.  That takes about two bits and the logarithm of
the mean document length per document, instead of 64, and a sampled select
structure finds any document without reading the others' offsets.

Layout, all little-endian: ids, offsets, doc_ids, and a trailer of fixed size
that says where each part lies.  Tasks write their files under new names and
return them, so a task that is run twice leaves an unused file at worst.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared_files import create, open_file
from thermograph.llm.tokens import text_encoder, tokenizer_json
from thermograph.operators.joins import materialize
from thermograph.session import new_run_dir

_HEAD = "<QQBQ"  # number of values, base, low bits, bytes of the high part
_TRAILER = "<8sQQQQB"  # mark, documents, documents without a doc_id, bytes of ids and of offsets, bytes an id
_MARK = b"TOKENS01"
_SAMPLE = 256  # a select sample for each so many values
_READ_DOCS = 2048  # documents read at a time


class EliasFano:
    """A non-decreasing sequence of integers in nearly the least space."""

    def __init__(self, base: int, low_bits: int, count: int, low: np.ndarray, high: np.ndarray,
                 samples: np.ndarray) -> None:
        self.base, self.low_bits, self.count = base, low_bits, count
        self._low, self._high, self._samples = low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        base = int(values[0]) if count else 0
        rest = (values.astype(np.int64) - base).astype(np.uint64)
        span = int(rest[-1]) + 1 if count else 1
        low_bits = max(0, (span // max(count, 1)).bit_length() - 1)
        places = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, dtype=np.uint8)
        high[places] = 1
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        return cls(base, low_bits, count, low, np.packbits(high, bitorder="little"), places[::_SAMPLE].astype("<u8"))

    def to_bytes(self) -> bytes:
        return b"".join([struct.pack(_HEAD, self.count, self.base % (1 << 64), self.low_bits, len(self._high)),
                         self._high.tobytes(), self._samples.tobytes(), self._low.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, base, low_bits, n_high = struct.unpack_from(_HEAD, data)
        at, n_samples = struct.calcsize(_HEAD), -(-count // _SAMPLE)
        high = np.frombuffer(data, np.uint8, n_high, at)
        samples = np.frombuffer(data, "<u8", n_samples, at + n_high)
        low = np.frombuffer(data, np.uint8, -1, at + n_high + 8 * n_samples)
        return cls(base - (1 << 64) if base >> 63 else base, low_bits, count, low, high, samples)

    def select(self, first: int, last: int) -> np.ndarray:
        """Values number ``first`` to ``last`` - 1, read from the nearest sample on."""
        last = min(last, self.count)
        if first >= last:
            return np.zeros(0, dtype=np.int64)
        start = int(self._samples[first // _SAMPLE])
        stop = int(self._samples[-(-last // _SAMPLE)]) if -(-last // _SAMPLE) < len(self._samples) else 8 * len(self._high)
        ones = np.flatnonzero(np.unpackbits(self._high[start // 8:-(-stop // 8)], bitorder="little")) + start // 8 * 8
        ones = ones[np.searchsorted(ones, start):][first % _SAMPLE:][: last - first]
        upper = (ones - np.arange(first, last)) << self.low_bits
        if not self.low_bits:
            return upper + self.base
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self._low[a // 8:-(-b // 8)], bitorder="little")[a % 8:][: b - a]
        low = bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return upper + low + self.base


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str) -> None:
        self._file = open_file(path)
        end = self._file.size() - struct.calcsize(_TRAILER)
        mark, self.documents, self.unnamed, self._ids, n_offsets, self._width = struct.unpack(
            _TRAILER, self._file.read_at(struct.calcsize(_TRAILER), end))
        if mark != _MARK:
            raise ValueError(f"{path} is not a token file")
        self.offsets = EliasFano.from_bytes(self._file.read_at(n_offsets, self._ids))
        rest = self._ids + n_offsets
        self.doc_ids = EliasFano.from_bytes(self._file.read_at(end - rest, rest))

    def read(self, first: int, last: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Bounds and ids of documents number ``first`` to ``last`` - 1 of the file."""
        bounds = self.offsets.select(first, last + 1)
        data = self._file.read_at(int(bounds[-1] - bounds[0]) * self._width, int(bounds[0]) * self._width)
        ids = np.frombuffer(data, f"<u{self._width}")
        return bounds, [ids[a:b] for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0], strict=True)]

    def names(self, first: int, last: int) -> list[int | None]:
        known = self.doc_ids.select(max(0, first - self.unnamed), max(0, last - self.unnamed)).tolist()
        return [None] * (last - first - len(known)) + known


def write_token_files(docs: DataFrame, folder: str, end_id: int = 2, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order; returns the list of files.

    Result: (part, path, documents, ids), one row per file; parts follow the
    order of doc_id.  A null text counts as empty, and ``end_id`` closes every
    document.  Documents without a doc_id come first; those with equal ones
    stand side by side, ordered by text.  An empty table gives no file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path, out = text_encoder(shared.value), f"{folder}/{uuid.uuid4().hex}.tokens", None
        ends, names, unnamed = [0], [], 0
        for batch in batches:
            if batch.num_rows and out is None:
                out = create(path)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                out.write(ids.astype(f"<u{width}").tobytes())
                out.write(end_id.to_bytes(width, "little"))
                ends.append(ends[-1] + len(ids) + 1)
                if doc_id is None:
                    unnamed += 1
                else:
                    names.append(doc_id)
        if out is None:
            return
        offsets = EliasFano.of(np.array(ends)).to_bytes()
        out.write(offsets)
        out.write(EliasFano.of(np.array(names, dtype=np.int64)).to_bytes())
        out.write(struct.pack(_TRAILER, _MARK, len(ends) - 1, unnamed, ends[-1] * width, len(offsets), width))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path],
                                          "documents": [len(ends) - 1], "ids": [ends[-1]]})

    width = 2 if max(end_id, text_encoder(shared.value).largest_id()) < 1 << 16 else 4
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return materialize(ordered.mapInArrow(run, "part long, path string, documents long, ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: (doc_id, start, ids), ids as little-endian unsigned 32-bit integers.

    ``files`` is what ``write_token_files`` returned; start counts the ids of
    all documents before.  Each file is read by a task of its own, some
    documents at a time.
    """
    before, starts = 0, {}
    for part, ids in files.select("part", "ids").orderBy("part").toLocalIterator():  # two numbers a file
        starts[part], before = before, before + ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                for at in range(0, file.documents, _READ_DOCS):
                    to = min(at + _READ_DOCS, file.documents)
                    bounds, ids = file.read(at, to)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.names(at, to), pa.int64()), pa.array(bounds[:-1] + starts[row["part"]]),
                         pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], ["doc_id", "start", "ids"])

    return files.mapInArrow(run, "doc_id long, start long, ids binary")


def stored_tokens(docs: DataFrame, end_id: int = 2, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and read all documents back."""
    return read_token_files(write_token_files(docs, new_run_dir(docs.sparkSession, "token-files"), end_id, tokenizer_file))
