"""Fingerprints of texts from which the paragraphs that two versions do not share can be read.

A fingerprint is an invertible Bloom lookup table.  Every distinct paragraph of
a text has a 64-bit digest, which is added to one cell in each of three rows; a
cell keeps how many digests it holds, their exclusive or, and that of short
checks of them.  Subtracting two fingerprints cancels what both texts hold.  A
cell left with one digest shows it; taking that digest out of its other cells
lays open the next, until nothing is left.

A fingerprint has a fixed size and shows some thirty differences.  Where there
are more, the digests are dealt to as many tables as they need, and parts that
still fail are dealt again to more.  All steps are built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.shared_files import stored

ROWS, WIDTH = 3, 16
# Turns of taking out digests; what needs more counts as failed and is dealt to more tables.
TURNS = 12
# Digests that a table should get when they are dealt to several.
_PER_TABLE = 20
# Longer paragraphs are cut after their sentences, so that one change does not hide the rest.
LONG_PARAGRAPH = 400
# Documents that are put in order together; more blocks than this are not made, they grow instead.
BLOCK_DOCUMENTS, MOST_BLOCKS = 2000, 10_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; blank ones do not count."""
    pieces = F.transform(F.split(text, "\n"), lambda p: F.when(F.length(p) > LONG_PARAGRAPH, F.split(p, r"(?<=[.!?])\s")).otherwise(F.array(p)))
    return F.array_distinct(F.transform(F.filter(F.flatten(pieces), lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p)))


def _entry(digest: Column, n: int = 1) -> Column:
    """A digest as a cell that it has for itself, and the cells that it belongs to as bits."""
    places = [F.call_function("shiftleft", F.lit(1).cast("long"), (F.shiftrightunsigned(digest, 16 * row).bitwiseAND(F.lit(WIDTH - 1))
                                                                   + row * WIDTH).cast("int")) for row in range(ROWS)]
    return F.struct(F.lit(n).cast("long").alias("n"), digest.alias("digest"), F.xxhash64(digest).bitwiseAND(F.lit(0xFFFF)).alias("check"),
                    reduce(Column.bitwiseOR, places).alias("cells"))


def _combined(one: Column, other: Column, sign: int) -> Column:
    return F.struct((one["n"] + sign * other["n"]).alias("n"), one["digest"].bitwiseXOR(other["digest"]).alias("digest"),
                    one["check"].bitwiseXOR(other["check"]).alias("check"))


def _table(entries: Column) -> Column:
    none = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("n", "digest", "check")])
    return _let(entries, lambda entries: F.transform(
        F.sequence(F.lit(0), F.lit(ROWS * WIDTH - 1)), lambda at: F.aggregate(
            F.filter(entries, lambda e: F.getbit(e["cells"], at) == 1), none, lambda cell, e: _combined(cell, e, 1))))


def sketch(digests: Column) -> Column:
    """Cells of the table that holds the digests."""
    return _table(F.transform(digests, lambda d: _entry(d)))


def as_text(cells: Column) -> Column:
    """A table as base64 text: 2 bytes for the number, 8 for the digests and 2 for the checks of each cell."""
    def written(cell: Column) -> Column:
        return F.concat(*[F.lpad(F.hex(value), size, "0") for value, size in (
            (cell["n"].bitwiseAND(F.lit(0xFFFF)), 4), (cell["digest"], 16), (cell["check"], 4))])

    return F.base64(F.unhex(F.array_join(F.transform(cells, written), "")))


def _lone(cells: Column) -> Column:
    """Entries of the digests that a cell holds alone, with the sign of their side."""
    entries = F.transform(F.filter(cells, lambda c: F.abs(c["n"]) == 1), lambda c: _let(_entry(c["digest"]), lambda e: F.when(
        e["check"] == c["check"], F.struct(c["n"].alias("n"), e["digest"].alias("digest"), e["check"].alias("check"), e["cells"].alias("cells")))))
    return F.array_distinct(F.array_compact(entries))


def differences(one: Column, other: Column) -> Column:
    """What two tables do not share, as (n, digest) with n 1 or -1 for the table that has it; null if it cannot be read."""
    return _read(F.zip_with(one, other, lambda a, b: _combined(a, b, -1)))


def _read(cells: Column) -> Column:
    """The digests in a table and their signs."""
    def state(cells: Column, found: Column) -> Column:
        return _let(cells, lambda c: F.struct(c.alias("cells"), _lone(c).alias("lone"), found.alias("found")))

    def turn(now: Column, _: Column) -> Column:
        rest = F.transform(now["cells"], lambda cell, at: F.aggregate(
            F.filter(now["lone"], lambda e: F.getbit(e["cells"], at) == 1), cell, lambda c, e: _combined(c, e, -1)))
        more = F.transform(now["lone"], lambda e: F.struct(e["n"].alias("n"), e["digest"].alias("digest")))
        return F.when(F.size(now["lone"]) == 0, now).otherwise(state(rest, F.concat(now["found"], more)))

    nothing = F.array().cast("array<struct<n:bigint,digest:bigint>>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), state(cells, nothing), turn, lambda end: F.when(
        F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0)), end["found"]))


def _count(found: Column) -> Column:
    """Number of differences; -1 if they could not be read."""
    return F.coalesce(F.size(found), F.lit(-1))


def _on_side(digests: str, side: int) -> Column:
    return F.transform(digests, lambda d: F.struct(F.lit(side).alias("side"), d.alias("digest")))


def count_differences(pairs: DataFrame) -> DataFrame:
    """(pair, differing): how many digests only one side of each pair has.

    ``pairs`` has a unique ``pair`` and the arrays ``one`` and ``other``, at
    least one of them not empty.  Each side is dealt to tables by the size of
    both; tables that cannot be read are dealt to twice as many.
    """
    tables = F.ceil((F.size("one") + F.size("other")) / _PER_TABLE)
    left, done, salt = pairs.select("pair", "one", "other", tables.alias("tables")), None, 1
    while True:
        sides = F.concat(_on_side("one", 0), _on_side("other", 1))
        dealt = left.select("pair", "tables", F.inline(sides)).groupBy(
            "pair", "tables", F.expr(f"pmod(xxhash64(digest, {salt}), tables)").alias("table"))
        both = dealt.agg(*[F.collect_list(F.when(F.col("side") == of, F.col("digest"))).alias(name) for of, name in enumerate(("one", "other"))])
        entries = F.concat(F.transform("one", lambda d: _entry(d)), F.transform("other", lambda d: _entry(d, -1)))
        read = stored(both.withColumn("differing", _count(_read(_table(entries)))).select(
            "pair", "tables", "differing", *[F.when(F.col("differing") < 0, F.col(name)).alias(name) for name in ("one", "other")]), "differences")
        now = read.where("differing >= 0").select("pair", "differing")
        done = now if done is None else done.unionByName(now)
        left = read.where("differing < 0").select("pair", "one", "other", (2 * F.col("tables")).alias("tables"))
        if left.isEmpty():
            return done.groupBy("pair").agg(F.sum("differing").alias("differing"))
        salt += 1


def _numbers(values: list[int] | list[float], kind: str = "bigint") -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, digests, next_text, next_digests): each text beside that of the next doc_id.

    The first document follows the last.  Rows with equal ids follow each other
    by their text; after a row without an id comes an empty text.  Blocks of
    neighbouring documents are sorted on their own, and the first of each is
    sent to the block before as well, so that the texts move once.
    """
    ids = docs.where("doc_id is not null").select("doc_id")
    blocks = min(MOST_BLOCKS, ids.count() // BLOCK_DOCUMENTS + 1)
    shares = _numbers([i / blocks for i in range(1, blocks)] or [1.0], "double")
    edges = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 10 * MOST_BLOCKS)).first()[0] or []))
    steps = [1 << k for k in reversed(range(len(edges).bit_length()))] or [1]
    limits = _numbers(edges or [0])

    def block_of(doc_id: Column) -> Column:
        """How many edges lie at or below the id, by halving."""
        return F.aggregate(_numbers(steps), F.lit(0).cast("long"), lambda at, step: F.when(
            F.get(limits, (at + step - 1).cast("int")) <= doc_id, at + step).otherwise(at))

    first = {r[0]: r[1] for r in ids.groupBy(block_of(F.col("doc_id"))).agg(F.min("doc_id")).collect()}
    used = sorted(first)
    before = dict(zip(used, used[-1:] + used[:-1], strict=True))
    firsts, befores = (_numbers([of.get(b, 0) for b in range(len(edges) + 2)]) for of in (first, before))
    here = F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(blocks))).otherwise(block_of(F.col("doc_id")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("here", here)
    own = F.struct(F.col("here").alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(F.get(befores, F.col("here").cast("int")).alias("block"), F.lit(True).alias("guest"))
    is_first = (F.col("here") >= 0) & (F.col("doc_id") == F.get(firsts, F.col("here").cast("int")))
    rows = texts.select("doc_id", "text", paragraph_digests(F.col("text")).alias("digests"),
                        F.inline(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    following = F.when(F.col("doc_id").isNotNull(), F.lead(F.struct("text", "digests")).over(order))
    return rows.withColumn("next", following).where("not guest").select(
        "doc_id", "text", "digests", F.coalesce("next.text", F.lit("")).alias("next_text"),
        F.coalesce("next.digests", F.array().cast("array<bigint>")).alias("next_digests"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and tell how alike they and the next text are.

    In the edited version the last half of the characters gives way to as many,
    or all, of the first characters of the next document by doc_id.  Returns,
    for every row of ``docs``, doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  The last two are the shares
    of common ones among all distinct paragraphs, from 0 to 1.  ``docs`` needs
    doc_id and text.

    A null text counts as empty, and two texts without paragraphs are alike.
    Repeated rows follow each other.  A row without a doc_id is followed by an
    empty text.  An empty table gives an empty result.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    texts = with_next_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "digests", "next_digests")
    cells = texts.withColumns({"edited_sha256": F.sha2(F.col("edited").cast("binary"), 256),
                               "edited_digests": paragraph_digests(F.col("edited"))}).withColumn("cells", sketch(F.col("digests")))
    others = ("edited", "next")
    # A table never shows more digests than it has cells.
    hopeless = {o: F.abs(F.size("digests") - F.size(f"{o}_digests")) > ROWS * WIDTH for o in others}
    read = cells.withColumns({f"{o}_differing": F.when(hopeless[o], -1).otherwise(
        _count(differences(F.col("cells"), sketch(F.col(f"{o}_digests"))))) for o in others})
    rows = stored(read.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", "edited_sha256", "digests", "edited_digests",
        F.when(F.col("next_differing") < 0, F.col("next_digests")).alias("next_digests"), F.size("next_digests").alias("next_size"),
        *[f"{o}_differing" for o in others]), "compared_texts")
    failed = F.array(*[F.struct((2 * F.col("row") + i).alias("pair"), F.col("digests").alias("one"), F.col(f"{o}_digests").alias("other"),
                                (F.col(f"{o}_differing") < 0).alias("failed")) for i, o in enumerate(others)])
    more = count_differences(rows.select(F.inline(failed)).where("failed")).groupBy(F.expr("pair div 2").alias("of")).agg(
        *[F.max(F.when(F.col("pair") % 2 == i, F.col("differing"))).alias(f"{o}_more") for i, o in enumerate(others)])

    def likeness(other: str, size: Column) -> Column:
        total = F.size("digests") + size
        differing = F.coalesce(f"{other}_more", f"{other}_differing")
        return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing)).alias(f"near_{other}")

    return rows.join(more, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(sketch(F.col("digests"))).alias("fingerprint"),
        as_text(sketch(F.col("edited_digests"))).alias("edited_fingerprint"),
        likeness("edited", F.size("edited_digests")), likeness("next", F.col("next_size")))
