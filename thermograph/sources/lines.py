"""Uploaded tab-separated lines: parsing, strict acceptance, quarantine, re-uploads.

``reading_lines`` holds one row per uploaded line: file_name, line_no,
received_at and the raw text.  Parsing is a projection of built-in column
functions (see ``thermograph.functions.parsing``), so it runs in generated
code on every partition with no Python in the loop.

File-level decisions (accept or reject a whole file, find re-uploaded
copies) are aggregates per file joined back to the lines; the per-file table
is counted before it is broadcast, and a file with a third of all lines is
still split over many tasks because the lines are never grouped by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.parsing import (
    is_blank,
    line_fields,
    parse_decimal,
    parse_integer,
    trim_space,
    unquote,
)
from thermograph.operators.joins import DEFAULT_BROADCAST_ROWS, join_small, materialize
from thermograph.schema import QUALITY, STATION_ID, TEMPERATURE, YEAR

LINE_KEY = ["file_name", "line_no"]
PARSED_COLUMNS = [STATION_ID, YEAR, TEMPERATURE, QUALITY]

# Reasons a strict load rejects a line, in the order they are checked.
REJECT_REASONS = ("missing_field", "bad_station_id", "bad_year", "bad_temperature",
                  "bad_quality")


# Type each of the four fields is cast to before its pattern check.
FIELD_TYPES = ("bigint", "int", "double", "double")


def with_field_texts(df: DataFrame) -> DataFrame:
    """Add ``__text0`` .. ``__text3``: the cleaned fields of the ``__fields`` array.

    Each field is trimmed in one projection and unquoted in the next.  The
    unquoting refers to the trimmed text several times, so Spark keeps the
    two projections apart instead of inlining the trim into every use, and
    each field is trimmed once per line.
    """
    trimmed = df.withColumns({f"__raw{i}": trim_space(F.get(F.col("__fields"), i))
                              for i in range(4)})
    return trimmed.withColumns({f"__text{i}": unquote(F.col(f"__raw{i}"))
                                for i in range(4)}).drop(*[f"__raw{i}" for i in range(4)])


def with_reading_columns(df: DataFrame) -> DataFrame:
    """Add the four parsed reading columns computed from a ``__fields`` array column."""
    return parse_field_texts(with_field_texts(df))


def parse_field_texts(texts: DataFrame) -> DataFrame:
    """Replace the cleaned field texts of ``with_field_texts`` by the four reading columns.

    The casts are computed once each in their own projection; the final one
    checks them against the accepted text forms.  The helper columns are
    dropped again.
    """
    cast = texts.withColumns({f"__num{i}": F.col(f"__text{i}").try_cast(t)
                              for i, t in enumerate(FIELD_TYPES)})

    def text(i: int) -> F.Column:
        return F.col(f"__text{i}")

    def num(i: int) -> F.Column:
        return F.col(f"__num{i}")

    parsed = cast.withColumns({
        STATION_ID: parse_integer(text(0), FIELD_TYPES[0], num(0)),
        YEAR: parse_integer(text(1), FIELD_TYPES[1], num(1)),
        TEMPERATURE: parse_decimal(text(2), num(2)),
        QUALITY: parse_decimal(text(3), num(3)),
    })
    return parsed.drop(*[f"__text{i}" for i in range(4)], *[f"__num{i}" for i in range(4)])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their parsed reading columns and field count.

    Keeps every input column and adds ``station_id``, ``year``,
    ``temperature``, ``quality`` and ``n_fields``.  Unparsable or absent
    fields are null; a header or junk line yields a row of nulls.
    """
    with_fields = (lines.where(~is_blank(F.col("line")))
                   .withColumn("__fields", line_fields(F.col("line"))))
    return with_reading_columns(with_fields).select(
        *lines.columns, STATION_ID, YEAR, TEMPERATURE, QUALITY,
        F.size("__fields").alias("n_fields"))


def parsed_readings(lines: DataFrame) -> DataFrame:
    """Permissive parse: one typed row per non-blank line, nulls where unparsable."""
    return parse_lines(lines).select(*LINE_KEY, *PARSED_COLUMNS)


def bad_line() -> F.Column:
    """True for a parsed line with one of its four fields absent or unparsable."""
    bad = F.lit(False)
    for c in PARSED_COLUMNS:
        bad = bad | F.col(c).isNull()
    return bad


def reject_reason() -> F.Column:
    """The first reason a parsed line fails the strict rules, or null."""
    return (F.when(F.col("n_fields") < 4, F.lit("missing_field"))
            .when(F.col(STATION_ID).isNull(), F.lit("bad_station_id"))
            .when(F.col(YEAR).isNull(), F.lit("bad_year"))
            .when(F.col(TEMPERATURE).isNull(), F.lit("bad_temperature"))
            .when(F.col(QUALITY).isNull(), F.lit("bad_quality")))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per uploaded file: its non-blank line count and whether strict loading accepts it.

    A file is rejected when any non-blank line has one of its first four
    fields absent or unparsable (NaN counts as well-formed).  A file with
    blank lines only is accepted with no rows.
    """
    filled = ~is_blank(F.col("line"))
    return (with_reading_columns(lines.withColumn("__fields", line_fields(F.col("line"))))
            .groupBy("file_name")
            .agg(F.count(F.when(filled, 1)).alias("rows"),
                 F.count(F.when(filled & bad_line(), 1)).alias("bad_lines"))
            .select("file_name", (F.col("bad_lines") == 0).alias("accepted"), "rows"))


def accepted_readings(lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Strict parse: the lines of files without a bad line, none of them null."""
    parsed = parse_lines(lines)
    if verdicts is None:
        verdicts = file_verdicts(lines)
    rejected = verdicts.where(~F.col("accepted")).select("file_name")
    return (join_small(parsed, rejected, ["file_name"], how="left_anti")
            .select(*LINE_KEY, *PARSED_COLUMNS))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line strict loading rejects, with the first reason."""
    return (parse_lines(lines)
            .withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select(*LINE_KEY, "received_at", "reason", "line"))


def text_id_readings(lines: DataFrame) -> DataFrame:
    """Readings with a known year and temperature, station id kept as text.

    The station id is kept exactly as written once trimmed and unquoted, so
    '007' and '7' stay different stations; empty text is null.
    """
    fields = (lines.where(~is_blank(F.col("line")))
              .withColumn("__fields", line_fields(F.col("line"))))
    parsed = parse_field_texts(with_field_texts(fields).withColumn(
        "__station_text", F.when(F.col("__text0") != F.lit(""), F.col("__text0"))))
    return (parsed.select(F.col("__station_text").alias(STATION_ID), YEAR, TEMPERATURE, QUALITY)
            .where(F.col(YEAR).isNotNull() & F.col(TEMPERATURE).isNotNull()))


def reuploaded_files(lines: DataFrame, verify: bool = True) -> DataFrame:
    """Files whose content repeats an earlier file line for line.

    Each file gets a fingerprint from aggregates that need no ordering: its
    line count, total length and two independent XOR-combined hashes of
    (line_no, line).  Files with equal fingerprints form a group of copies
    whose original is the earliest received, ties to the smallest name.
    With ``verify`` each candidate copy is then compared with its original
    line by line through a join on (file, line_no), so no file is reported
    on the hashes alone.  Only copy-to-original pairs are
    formed, never all pairs in a group.  The candidate list is stored and
    counted once; under the broadcast bound it is broadcast to both sides of
    the line comparison, whose join on (file, line_no) spreads even a file
    copied many times over all tasks.
    """
    per_file = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.length("line").cast("long")).alias("__chars"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("__h1"),
        F.bit_xor(F.hash("line", "line_no").cast("long")).alias("__h2"))
    fingerprint = ["lines", "__chars", "__h1", "__h2"]
    originals = per_file.groupBy(*fingerprint).agg(
        F.min(F.struct("received_at", "file_name")).alias("__orig"))
    candidates = (per_file.join(originals, fingerprint)
                  .where(F.col("file_name") != F.col("__orig.file_name"))
                  .select("file_name", F.col("__orig.file_name").alias("original_file"),
                          "received_at", "lines"))
    if not verify:
        return candidates
    candidates = materialize(candidates)
    found = candidates.count()
    if found == 0:
        return candidates
    pairs = candidates.select(F.col("file_name").alias("__copy"),
                              F.col("original_file").alias("__orig_file"))
    originals = pairs.select("__orig_file").distinct()
    if found <= DEFAULT_BROADCAST_ROWS:
        pairs, originals = F.broadcast(pairs), F.broadcast(originals)
    copy_side = lines.select(F.col("file_name").alias("__copy"), "line_no",
                             F.col("line").alias("__copy_line")).join(pairs, "__copy")
    orig_side = lines.select(F.col("file_name").alias("__orig_file"), "line_no",
                             F.col("line").alias("__orig_line")).join(
        originals, "__orig_file", "left_semi")
    matched = (copy_side.join(orig_side, ["__orig_file", "line_no"])
               .where(F.col("__copy_line") == F.col("__orig_line"))
               .groupBy("__copy").agg(F.count(F.lit(1)).alias("__same")))
    return (candidates.join(matched, candidates["file_name"] == matched["__copy"])
            .where(F.col("__same") == F.col("lines"))
            .select("file_name", "original_file", "received_at", "lines"))


def late_upload_years(lines: DataFrame) -> DataFrame:
    """Per upload file, the years it covers that earlier uploads already reported.

    A year is reported once some file with a reading for it (year and
    temperature parsed) has arrived; a file received later with readings for that year revises an
    already published figure.  One row per file revising at least one year:
    its arrival time, how many years it revises, the first and last of them.
    Works on (file, year) pairs and a one-row-per-year table of first
    arrivals, never on a whole file.
    """
    covered = (parse_lines(lines)
               .where(F.col(YEAR).isNotNull() & F.col(TEMPERATURE).isNotNull())
               .groupBy("file_name", YEAR).agg(F.min("received_at").alias("received_at")))
    first_seen = covered.groupBy(YEAR).agg(F.min("received_at").alias("__first"))
    return (covered.join(first_seen, YEAR)
            .where(F.col("received_at") > F.col("__first"))
            .groupBy("file_name")
            .agg(F.min("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("years"),
                 F.min(YEAR).alias("first_year"),
                 F.max(YEAR).alias("last_year")))
