"""Documents that contain items of a benchmark, found by SimHash windows.

A window of a document has as many five-word shingles as the item that it may
hold.  Only windows that share a shingle with some item can be similar to it,
so only those get a fingerprint, and meet the items that they share one with.
The fingerprints are matched through a multi-index: with ``b`` blocks of bits, two fingerprints that differ in fewer
than ``b`` bits agree on one block at least, so no pair within the radius is
missed.  Candidates are then compared exactly by their weighted shingles,
where a shingle weighs as often as it occurs.

All steps are built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.operators.joins import materialize

SHINGLE_WORDS = 5
# Largest tables sent to every task: a row takes well under a kilobyte, an id some bytes.
BROADCAST_ITEM_ROWS = 200_000
BROADCAST_DOCUMENTS = 500_000
BROADCAST_HASHES = 5_000_000


def bounded(df: DataFrame, rows: int) -> DataFrame:
    """Send ``df`` to every task only if it has at most so many rows; else it is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def _shingles(text: Column) -> Column:
    """Hashes of the text's overlapping shingles, in order; none for fewer than five words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    hashes = F.transform(F.array(words), lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)])),
        F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(0))))
    return F.coalesce(hashes[0], F.array().cast("array<bigint>"))


def _fingerprint(shingles: Column) -> Column:
    """Majority of every bit over the shingle hashes."""
    def bit(b: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda h: F.getbit(h, b) == 1))
        return F.when(2 * ones > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(0)

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), bit)
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


def _blocks(fingerprint: Column, blocks: int) -> Column:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
                              .alias("value")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])


def _similarity(some: Column, others: Column) -> Column:
    """Shared weight over total weight of two lists of shingles."""
    def count(all_of: Column, one: Column) -> Column:
        return F.size(all_of) - F.size(F.array_remove(all_of, one))

    shared = F.aggregate(F.array_distinct(some), F.lit(0), lambda n, h: n + F.least(count(some, h), count(others, h)))
    return shared / (F.size(some) + F.size(others) - shared)


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, similarity), one row per pair.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Words are
    runs of letters and digits without regard to case.  similarity is that of
    the best window.  ``radius`` is the largest number of differing bits; at
    20 of 64, items of usual length with a similarity of 0.8 pass.  Items and
    documents with fewer than five words, null texts, and rows without an id
    match nothing.  Rows with one id count as one document.
    """
    index = materialize(items.where("item_id is not null").select("item_id", _shingles(F.col("text")).alias("item"))
                        .where(F.size("item") > 0).withColumn("print", _fingerprint(F.col("item")))
                        .withColumn("size", F.size("item")))
    places = index.select("item_id", "size", F.posexplode("item").alias("at", "h")).distinct()
    shingled = docs.where("doc_id is not null").select("doc_id", _shingles(F.col("text")).alias("shingles"))
    every = shingled.select("doc_id", F.size("shingles").alias("n"), F.posexplode("shingles").alias("pos", "h"))
    if places.count() > BROADCAST_ITEM_ROWS:  # shingles of no item are dropped before the rest is shuffled
        every = every.join(bounded(places.select("h").distinct(), BROADCAST_HASHES), "h", "left_semi")
    hits = every.join(bounded(places, BROADCAST_ITEM_ROWS), "h")
    start = F.greatest(F.least(F.col("pos") - F.col("at"), F.col("n") - F.col("size")), F.lit(0))
    windows = materialize(hits.groupBy("doc_id", start.alias("start"), "size").agg(F.collect_set("item_id").alias("items"))
                          .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "items")).alias("windows")))
    texts = docs.join(bounded(windows, BROADCAST_DOCUMENTS), "doc_id").select(
        "doc_id", "windows", _shingles(F.col("text")).alias("shingles"))
    cut = texts.select("doc_id", F.explode("windows").alias("w"), "shingles").select(
        "doc_id", "w.items", F.slice("shingles", F.col("w.start") + 1, F.col("w.size")).alias("window"))
    printed = cut.withColumn("window_print", _fingerprint(F.col("window")))
    one = printed.withColumn("item_id", F.explode("items")).select("*", F.inline(_blocks(F.col("window_print"), radius + 1)))
    other = bounded(index.select("*", F.inline(_blocks(F.col("print"), radius + 1))), BROADCAST_ITEM_ROWS)
    near = one.join(other, ["item_id", "block", "value"]).where(
        F.bit_count(F.col("window_print").bitwiseXOR(F.col("print"))) <= radius)
    return (near.withColumn("similarity", _similarity(F.col("window"), F.col("item"))).where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))
