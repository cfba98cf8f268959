"""Headerless tab-separated reading files on disk.

Each line of a file is one reading: station id, year, temperature and
quality.  The files are read as text, so every line reaches the same
column-expression parser as uploaded lines (no CSV quoting rules or type
inference in between), and each row keeps the path of its file, which is
all a strict load needs to accept or reject whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators.joins import join_small
from thermograph.schema import READING_COLUMNS
from thermograph.sources.lines import bad_line, parse_lines


def read_tsv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the text files under ``path`` with the file each came from.

    Lines end at a newline only; a carriage return before it stays in the
    line and is dropped by the parser, like any other trailing CR.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def tsv_readings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed readings from TSV lines.

    Permissive (default): one row per non-blank line, unparsable fields null.
    Strict: only files whose every non-blank line has four well-formed
    fields; a file with one bad line contributes nothing.
    """
    parsed = parse_lines(lines)
    if not strict:
        return parsed.select(*READING_COLUMNS)
    rejected = parsed.where(bad_line()).select("file_name").distinct()
    return join_small(parsed, rejected, ["file_name"], how="left_anti").select(*READING_COLUMNS)
