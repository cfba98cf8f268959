"""Parsing of dirty uploaded lines, permissive and strict."""

from __future__ import annotations

import datetime as dt

from tests.helpers import bag, rows
from thermograph.schema import LINES_SCHEMA
from thermograph.sources import lines as src_lines

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)

# Lines of one made-up upload; every variant a permissive parse must survive.
LINES_A = [
    "1\t2000\t10.5\t0.95",
    "007\t2000\t-3\t1",
    "",
    "   \r",
    "2\t2000\t\t0.99",
    "3\t2000\twarm\t0.99",
    "4\t2000\t8.0",
    "5\t2000\t9.0\t0.97\textra remark",
    "6\t 2000 \t7.0\t0.96",
    "AB1\t2000\t6.0\t0.96",
    "8\t2000\t5.0\tNaN",
    '"9"\t2000\t"4.5"\t.98',
    "10\t2000\t1e999\t0.9",
    "11\t2000\t-Infinity\t0.9\r",
    "12\t99999999999\t1.5\t0.9",
    "13,2000,1.0,0.99",
    "14\t2000\t1d\t0.9",
    "15\t2000\t−5.0\t0.9",
]
# A clean made-up upload.
LINES_B = ["20\t2001\t1.0\t0.99", "", "21\t2001\t-0.0\t0.95\r"]


def _lines(spark):
    data = [("a.tsv", i + 1, T0, line) for i, line in enumerate(LINES_A)]
    data += [("b.tsv", i + 1, T0, line) for i, line in enumerate(LINES_B)]
    return spark.createDataFrame(data, LINES_SCHEMA)


def test_permissive_parse(spark):
    got = {r[1]: r[2:] for r in rows(src_lines.parsed_readings(_lines(spark))) if r[0] == "a.tsv"}
    assert 3 not in got and 4 not in got
    assert got[1] == (1, 2000, 10.5, 0.95)
    assert got[2] == (7, 2000, -3.0, 1.0)
    assert got[5] == (2, 2000, None, 0.99)
    assert got[6] == (3, 2000, None, 0.99)
    assert got[7] == (4, 2000, 8.0, None)
    assert got[8] == (5, 2000, 9.0, 0.97)
    assert got[9] == (6, 2000, 7.0, 0.96)
    assert got[10] == (None, 2000, 6.0, 0.96)
    assert got[11] == (8, 2000, 5.0, "NaN")
    assert got[12] == (9, 2000, 4.5, 0.98)
    assert got[13] == (10, 2000, None, 0.9)
    assert got[14] == (11, 2000, float("-inf"), 0.9)
    assert got[15] == (12, None, 1.5, 0.9)
    assert got[16] == (None, None, None, None)
    assert got[17] == (14, 2000, None, 0.9)
    assert got[18] == (15, 2000, None, 0.9)


def test_strict_rejects_whole_file(spark):
    lines = _lines(spark)
    accepted = rows(src_lines.accepted_readings(lines))
    assert {r[0] for r in accepted} == {"b.tsv"}
    assert bag([r[1:] for r in accepted]) == bag([(1, 20, 2001, 1.0, 0.99), (3, 21, 2001, 0.0, 0.95)])
    verdicts = {r[0]: r[1:] for r in rows(src_lines.file_verdicts(lines))}
    assert verdicts == {"a.tsv": (False, 16), "b.tsv": (True, 2)}


def test_quarantine_reasons(spark):
    got = {r[1]: r[3] for r in rows(src_lines.quarantined_lines(_lines(spark)))}
    assert got == {5: "bad_temperature", 6: "bad_temperature", 7: "missing_field",
                   10: "bad_station_id", 13: "bad_temperature", 15: "bad_year",
                   16: "missing_field", 17: "bad_temperature", 18: "bad_temperature"}


def test_text_ids_keep_spelling(spark):
    data = [("c.tsv", 1, T0, "007\t2000\t5.0\t1"), ("c.tsv", 2, T0, "7\t2000\t5.0\t1"),
            ("c.tsv", 3, T0, ' "10" \t2000\t5.0\t1'), ("c.tsv", 4, T0, "\t2000\t5.0\t1")]
    got = bag(src_lines.text_id_readings(spark.createDataFrame(data, LINES_SCHEMA)))
    assert got == bag([("007", 2000, 5.0, 1.0), ("7", 2000, 5.0, 1.0), ("10", 2000, 5.0, 1.0),
                       (None, 2000, 5.0, 1.0)])


def test_reupload_detection_exact(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    body = ["1\t2000\t1.0\t1", "", "2\t2000\t2.0\t1\r"]
    data = []
    for name, ts, text in [("orig", t1, body), ("copy1", t2, body), ("copy0", t2, body),
                           ("other", t1, ["1\t2000\t1.0\t1", "", "2\t2000\t2.0\t1"]),
                           ("shuffled", t3, [body[2], body[1], body[0]])]:
        data += [(name, i + 1, ts, line) for i, line in enumerate(text)]
    got = rows(src_lines.reuploaded_files(spark.createDataFrame(data, LINES_SCHEMA)))
    assert sorted(r[:2] for r in got) == [("copy0", "orig"), ("copy1", "orig")]
