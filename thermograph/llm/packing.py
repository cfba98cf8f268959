"""Best-fit packing of tokenized documents into sequences of fixed length.

Pieces are dealt into groups of bounded size and every group is packed by
best-fit decreasing.  A lower bound from dual feasible functions then
certifies the group's number of sequences.  A certified group keeps its
sequences apart from the emptiest one; a group with a gap to its bound keeps
only full sequences.  What groups give away is dealt anew and packed again,
until one group takes all that is left.  The number of sequences and the bound
of the whole table are stored beside the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.llm.shared_files import small_batches
from thermograph.llm.tokens import text_encoder, tokenizer_json
from thermograph.operators.joins import materialize
from thermograph.session import new_run_dir

GROUP_PIECES = 100_000
MAX_ROUNDS = 6
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, capacity: int = 2048, end_id: int = 0,
                 tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of every document, cut only where they exceed ``capacity``.

    Returns (doc_id, piece, start, length, ids): ids are little-endian
    unsigned 32-bit integers, and ``end_id`` closes every document.  A null
    or empty text is that one id.  Repeated rows and rows without a doc_id
    each give their own pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_file))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left, before words fill the memory
        encoder = text_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py()) + end
                rows += [(doc_id, n, at // 4, (len(part := ids[at:at + 4 * capacity])) // 4, part)
                         for n, at in enumerate(range(0, len(ids), 4 * capacity))]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(run, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs.

    Each threshold t up to half the capacity gives a dual feasible function:
    lengths above capacity - t count as a whole sequence, lengths below t as
    nothing, the others as they are.
    """
    return _bound_of_counts(np.bincount(lengths, minlength=capacity + 1), capacity)


def _bound_of_counts(count: np.ndarray, capacity: int) -> int:
    """The same for the number of pieces of every length from 0 to ``capacity``."""
    tokens = np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    large = count.sum() - np.cumsum(count)[capacity - t]
    middle = tokens[capacity - t] - np.where(t > 0, tokens[t - 1], 0)
    return int((large - (-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every length, and the free space of every sequence."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set if some sequence has s free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fits := spaces >> length:
            space = length + (fits & -fits).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i], free[at] = at, capacity - space, space - length
        by_space[free[at]].append(at)
        spaces |= 1 << free[at]
    return sequence, offset, np.array(free, dtype=np.int64)


def _settled(lengths: np.ndarray, free: np.ndarray, capacity: int) -> np.ndarray:
    """Which sequences a group keeps when the others are to be packed again."""
    if len(free) > lower_bound(lengths, capacity):
        return free == 0
    keep = np.ones(len(free), dtype=bool)
    keep[np.argmax(free)] = free.max() == 0
    return keep


def packing_bound(packed: DataFrame, capacity: int) -> tuple[int, int]:
    """Number of sequences of packed pieces, and the least that any packing of them needs."""
    rows = packed.groupBy("length").agg(F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("first")).collect()
    count = np.zeros(capacity + 1, dtype=np.int64)
    for row in rows:
        count[row["length"]] = row["n"]
    return sum(row["first"] for row in rows), _bound_of_counts(count, capacity)


def _packer(names: list[str], capacity: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs one group; sequence_id is null for pieces to be packed again."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        done = (np.ones(len(free), dtype=bool) if last else _settled(lengths, free, capacity))[sequence]
        number = (turn << 56) + (table["group"][0].as_py() << 28) + sequence
        return (table.select(names).append_column("sequence_id", pa.array(number, mask=~done))
                .append_column("offset", pa.array(offset)))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES,
                max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a column length between 1 and ``capacity``; every other
    column is carried along and comes back unchanged.  Adds sequence_id and
    offset, which must not be columns already; the pieces of a sequence fill
    it from 0 without gaps.  An empty table gives an empty result.  A table
    with n_sequences and lower_bound goes to a new folder packing_bound of the
    run's output, where a gap between the two shows.
    """
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    with small_batches(pieces.sparkSession):  # tokenizing keeps many words in memory beside the texts
        left, placed = materialize(pieces), None
    for turn in range(1, max_rounds + 1):
        groups = max(1, -(-left.count() // group_pieces))
        last = groups == 1 or turn == max_rounds
        dealt = left.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        pack = _packer(names, capacity, turn, last)
        packed = materialize(dealt.groupBy("group").applyInArrow(pack, f"{schema}, sequence_id long, offset long"))
        now = packed.where("sequence_id is not null")
        placed = now if placed is None else placed.unionByName(now)
        if last:
            spark = pieces.sparkSession
            spark.createDataFrame([packing_bound(placed, capacity)], "n_sequences long, lower_bound long").write.parquet(
                f"{new_run_dir(spark, 'packing_bound')}/bound")
            return placed
        left = packed.where("sequence_id is null").select(*names)
    raise ValueError("max_rounds must be at least 1")
