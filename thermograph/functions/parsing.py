"""Parsing of uploaded tab-separated reading lines, as column expressions.

A line holds station id, year, temperature and quality separated by tabs.
Uploads are dirty, so every field is parsed defensively:

* one trailing carriage return is dropped; a line that is then empty or all
  white space is blank and carries no reading;
* fields are split on tabs; later fields are ignored and absent ones are null;
* each field is trimmed of white space, then of one pair of enclosing double
  quotes;
* integers are an optional sign and ASCII digits (``007`` is 7);
* decimals are ASCII with optional sign, fraction (``.97`` allowed) and
  exponent, or NaN / Infinity in any case;
* anything else, or a value outside the column type's range, is null.

The patterns gate Spark's own casts, which are more lenient (they accept
suffixes such as ``1d`` and overflow to infinity).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the uploads contain it: space, tab, line breaks, form feed.
WHITE_SPACE = " \t\n\x0b\f\r"

# Accepted text forms of the numeric fields.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|infinity)\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_space(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def drop_trailing_cr(line: Column | str) -> Column:
    """The line without one final carriage return."""
    line = _col(line)
    return F.when(line.endswith("\r"),
                  F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column | str) -> Column:
    """True for a line that is empty or all white space once its CR is gone."""
    return F.length(_trim_space(_col(line))) == 0


def line_fields(line: Column | str) -> Column:
    """Array of the tab-separated fields of a line (CR removed).

    At most five elements: the four reading fields and, when present, the
    unsplit rest, which is ignored; a long remark with many tabs costs one
    split, not one per tab.
    """
    return F.split(drop_trailing_cr(line), "\t", 5)


def trim_space(field: Column) -> Column:
    """The field without leading and trailing white space."""
    return _trim_space(field)


def unquote(trimmed: Column) -> Column:
    """A trimmed field without one pair of enclosing double quotes."""
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    return F.when(quoted, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def clean_field(field: Column) -> Column:
    """Trim white space, then strip one pair of enclosing double quotes."""
    return unquote(_trim_space(field))


def parse_integer(text: Column, type_name: str = "bigint",
                  parsed: Column | None = None) -> Column:
    """Signed ASCII digits as an integer of ``type_name``; null otherwise or on overflow.

    Spark's cast runs first and the pattern only confirms what it accepted,
    so junk text costs one failed cast and no pattern match.  ``parsed`` is
    the cast of ``text`` when it is already computed as a column.
    """
    if parsed is None:
        parsed = text.try_cast(type_name)
    return F.when(parsed.isNotNull() & text.rlike(INTEGER_PATTERN), parsed)


def parse_decimal(text: Column, parsed: Column | None = None) -> Column:
    """ASCII decimal, NaN or Infinity as a double; null otherwise.

    A decimal too large for a double is out of range and null rather than
    infinite; only the words NaN and Infinity (any case, optional sign)
    give those values.  The words are mapped directly, because Spark's cast
    accepts some spellings (``NaN``, ``-Infinity``) and not others
    (``-nan``).  ``parsed`` is the cast of ``text`` to double when it is
    already computed as a column.
    """
    if parsed is None:
        parsed = text.try_cast("double")
    finite = parsed.isNotNull() & (F.abs(parsed) != F.lit(_INF)) & text.rlike(DECIMAL_PATTERN)
    lowered = F.lower(text)
    special = (F.when(lowered.contains("nan"), F.lit(float("nan")))
               .when(lowered.startswith("-"), F.lit(-_INF))
               .otherwise(F.lit(_INF)))
    return F.when(finite, parsed).when(text.rlike(SPECIAL_PATTERN), special)


def text_id(field: Column) -> Column:
    """A cleaned field kept as text; empty text is null."""
    cleaned = clean_field(field)
    return F.when(cleaned != F.lit(""), cleaned)
