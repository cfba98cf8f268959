"""Column expressions: quality gate and raw-line field parsing.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation on the JVM.
"""

from thermograph.functions.parsing import (
    clean_field,
    drop_trailing_cr,
    is_blank,
    line_fields,
    parse_decimal,
    parse_integer,
    text_id,
)
from thermograph.functions.quality import is_trusted

__all__ = [
    "clean_field",
    "drop_trailing_cr",
    "is_blank",
    "is_trusted",
    "line_fields",
    "parse_decimal",
    "parse_integer",
    "text_id",
]
