"""Row normalization for comparing results with expectations."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    return v


def rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def bag(df_or_rows):
    data = df_or_rows if isinstance(df_or_rows, list) else rows(df_or_rows)
    return Counter(tuple(_norm(v) for v in r) for r in data)
