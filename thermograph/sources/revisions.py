"""Uploads that resend most of an earlier file with lines added, changed or dropped.

Files are compared by the sets of their line texts.  Files with equal sets
form a class that is searched once, through its earliest file.  To share more
than half of an earlier file's texts, a later file must hold at least one of
the earlier file's rarer half, so candidates meet only on those: a header or
remark that every file repeats brings no two files together.  The shared texts
of the remaining pairs are then counted in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.parsing import drop_trailing_cr, is_blank
from thermograph.operators.joins import join_small, materialize


def file_texts(lines: DataFrame) -> DataFrame:
    """One row per file and distinct text: file_name, text_key, received_at.

    The key is the first half of the text's SHA-256; all blank lines of a file
    share one row without a key, so that a file of blank lines is still known.
    """
    digest = F.unhex(F.substring(F.sha2(drop_trailing_cr("line"), 256), 1, 32))
    return (lines.groupBy("file_name", F.when(~is_blank("line"), digest).alias("text_key"))
            .agg(F.min("received_at").alias("received_at")))


def _classes(files: DataFrame) -> DataFrame:
    """One row per set of texts: the earliest file that holds it, and a number for it."""
    firsts = files.groupBy("texts", "hash1", "hash2").agg(
        F.min(F.struct("received_at", "file_name")).alias("first"))
    return materialize(firsts.withColumn("class", F.monotonically_increasing_id()))


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs (earlier, later) of classes that may share more than half of the earlier one's texts."""
    limits = texts.groupBy("class").agg(F.median("holders").alias("limit"))
    rare = join_small(texts, limits, ["class"]).where(F.col("holders") <= F.col("limit"))
    earlier = rare.where("holders > 1").select(
        "text_key", F.col("class").alias("earlier"), F.col("received_at").alias("earlier_at"),
        F.col("texts").alias("earlier_texts"))
    later = texts.where("holders > 1").select(
        "text_key", F.col("class").alias("later"), F.col("received_at").alias("later_at"),
        F.col("texts").alias("later_texts"))
    met = (earlier.join(later, "text_key")
           .where((F.col("earlier") != F.col("later")) & (F.col("earlier_at") <= F.col("later_at"))
                  & (2 * F.col("later_texts") > F.col("earlier_texts")))
           .groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("met")))
    sizes = rare.groupBy(F.col("class").alias("earlier")).agg(
        F.first("texts").alias("texts"), F.count(F.lit(1)).alias("rare"))
    # Even if all of the earlier file's other texts were shared, they must make up more than half.
    return (join_small(met, sizes, ["earlier"])
            .where(2 * (F.col("met") + F.col("texts") - F.col("rare")) > F.col("texts"))
            .select("earlier", "later"))


def _closest_earlier(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Per class that resends an earlier one: the one it shares most texts with, ties to the earliest."""
    held = texts.where("holders > 1").select("class", "text_key")
    wanted = join_small(held.withColumnRenamed("class", "earlier"), _candidates(texts), ["earlier"])
    shared = (wanted.join(held.withColumnRenamed("class", "later"), ["later", "text_key"])
              .groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("shared")))
    sides = [classes.select(F.col("class").alias(side), F.col("first").alias(f"{side}_first"),
                            F.col("texts").alias(f"{side}_texts")) for side in ("earlier", "later")]
    return (shared.join(sides[0], "earlier").join(sides[1], "later")
            .where((F.col("earlier_first") < F.col("later_first"))
                   & (2 * F.col("shared") > F.col("earlier_texts")))
            .groupBy(F.col("later").alias("class"))
            .agg(F.min(F.struct((-F.col("shared")).alias("minus_shared"), F.col("earlier_first").alias("first"),
                                F.col("earlier_texts").alias("texts"))).alias("best")))


def revised_files(lines: DataFrame) -> DataFrame:
    """Files that hold more than half of an earlier file's distinct texts.

    Texts are compared without one trailing carriage return; blank ones, line
    order and repeats don't matter.  Each such file comes with the earlier one
    it shares most texts with (ties to the earliest, then to the smallest
    name), and how many texts both hold or only one of them.  Exact copies are
    included; files of blank lines resend nothing.
    """
    contents = materialize(file_texts(lines))
    keyed = F.col("text_key").isNotNull()
    files = contents.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"), F.count("text_key").alias("texts"),
        F.bit_xor(F.when(keyed, F.xxhash64("text_key"))).alias("hash1"),
        F.bit_xor(F.when(keyed, F.xxhash64("text_key", F.lit(1)))).alias("hash2")).where("texts > 0")
    files = materialize(files)
    classes = _classes(files)
    entries = join_small(contents.where(keyed).select("file_name", "text_key"), classes.select(
        F.col("first.file_name").alias("file_name"), F.col("first.received_at").alias("received_at"),
        "class", "texts"), ["file_name"]).drop("file_name")
    holders = entries.groupBy("text_key").agg(F.count(F.lit(1)).alias("holders"))
    best = _closest_earlier(materialize(entries.join(holders, "text_key")), classes)

    found = files.join(classes, ["texts", "hash1", "hash2"]).join(best, "class", "left")
    # A later copy meets its own class's first file, unless a still earlier file holds all its texts too.
    searched = ((F.col("file_name") == F.col("first.file_name"))
                | F.coalesce(-F.col("best.minus_shared") == F.col("texts"), F.lit(False)))
    own = F.struct((-F.col("texts")).alias("minus_shared"), "first", "texts")
    shared = -F.col("match.minus_shared")
    return (found.withColumn("match", F.when(searched, F.col("best")).otherwise(own))
            .where(F.col("match").isNotNull())
            .select("file_name", F.col("match.first.file_name").alias("earlier_file"),
                    shared.alias("shared_lines"), (F.col("texts") - shared).alias("added_lines"),
                    (F.col("match.texts") - shared).alias("dropped_lines")))
