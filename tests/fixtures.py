"""Small readings tables built by the tests, with the odd rows that matter."""

from __future__ import annotations

from thermograph.schema import READINGS_SCHEMA

NAN = float("nan")

# Ties, duplicates, the 0.95 boundary, untrusted maxima and a year without a
# trusted reading.
GOLDEN = [
    (2, 2000, 30.0, 0.95),
    (10, 2000, 30.0, 0.99),
    (10, 2000, 30.0, 0.99),
    (10, 2000, 30.0, 0.96),
    (7, 2000, 30.0, 0.50),
    (3, 2000, 35.0, 0.94),
    (4, 2000, -5.0, 1.00),
    (11, 2000, -5.0, 0.90),
    (5, 2001, -2.5, 0.97),
    (6, 2002, 12.0, 0.80),
    (12, 2002, 12.0, 0.10),
]

# Nulls and NaN in every column.
NULLS = [
    (1, 2003, None, 0.99),
    (2, 2003, 4.0, 0.99),
    (None, 2003, 4.0, 0.99),
    (3, 2003, 9.0, None),
    (4, None, 50.0, 0.99),
    (5, 2004, None, 0.99),
    (6, 2005, NAN, 0.99),
    (7, 2005, 1.0, NAN),
]


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)
