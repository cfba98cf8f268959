"""The Spark line parser agrees with a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from thermograph.schema import LINES_SCHEMA
from thermograph.sources.lines import parsed_readings

WHITE = " \t\n\x0b\f\r"
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|infinity)", re.IGNORECASE)
LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def clean(field):
    text = field.strip(WHITE)
    if len(text) >= 2 and text[0] == '"' and text[-1] == '"':
        text = text[1:-1]
    return text


def to_int(text, kind):
    if text is None or not INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -LIMITS[kind] <= value < LIMITS[kind] else None


def to_double(text):
    if text is None:
        return None
    if SPECIAL.fullmatch(text):
        return float(text.lstrip("+-").replace("inity", "")) * (-1 if text.startswith("-") else 1)
    if DECIMAL.fullmatch(text):
        value = float(text)
        return None if math.isinf(value) else value
    return None


def parse(line):
    body = line[:-1] if line.endswith("\r") else line
    if body.strip(WHITE) == "":
        return None
    fields = body.split("\t")
    get = [clean(fields[i]) if i < len(fields) else None for i in range(4)]
    return (to_int(get[0], "bigint"), to_int(get[1], "int"), to_double(get[2]), to_double(get[3]))


pieces = st.sampled_from(["", "0", "7", "007", "-3", "+12", "2000", "99999999999", "9" * 20,
                          "1.5", ".97", "5.", "-0.0", "1e3", "1E-2", "1e999", "NaN", "-nan",
                          "Infinity", "-INFINITY", "inf", "1d", "0x1p3", "10,4", "−5.0",
                          "n/a", "warm", " ", "  ", '"', '""', '"4.5"', '" 7"', "\r", "\t"])
field = st.lists(pieces, min_size=0, max_size=3).map("".join)
line = st.lists(field, min_size=0, max_size=6).map("\t".join)
ending = st.sampled_from(["", "\r", "\r\r", " \r"])
lines = st.lists(st.tuples(line, ending).map("".join), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_parser_matches_python_rules(spark, texts):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("f", i + 1, t0, s) for i, s in enumerate(texts)], LINES_SCHEMA)
    got = bag(parsed_readings(df).drop("file_name"))
    want = bag([(i + 1, *parse(s)) for i, s in enumerate(texts) if parse(s) is not None])
    assert got == want
