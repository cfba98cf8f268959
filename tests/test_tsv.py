"""Reading headerless TSV files from disk."""

from __future__ import annotations

import os

from tests.helpers import bag
from thermograph.plans import jobs
from thermograph.sources.lines import parsed_readings
from thermograph.sources.tsv import read_tsv_lines, tsv_readings


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as handle:
        handle.write("\n".join(lines) + "\n")


def test_permissive_and_strict_tsv(spark, scratch):
    folder = f"{scratch}/tsv"
    # Made-up sensor files: one clean, one with a bad line and CRLF endings.
    _write(folder, "clean.tsv", ["1\t2000\t10.5\t0.95", "007\t2001\t-3\t1", ""])
    _write(folder, "dirty.tsv", ["2\t2000\t20.0\t0.99\r", "3\t2000\tn/a\t0.99\r", "  "])
    lines = read_tsv_lines(spark, folder)
    assert bag(tsv_readings(lines)) == bag([(1, 2000, 10.5, 0.95), (7, 2001, -3.0, 1.0),
                                            (2, 2000, 20.0, 0.99), (3, 2000, None, 0.99)])
    assert bag(tsv_readings(lines, strict=True)) == bag([(1, 2000, 10.5, 0.95),
                                                         (7, 2001, -3.0, 1.0)])


def test_tsv_round_trip_of_uploaded_lines(spark, sf0001, scratch):
    uploads = jobs._lines(spark, sf0001)
    folder = f"{scratch}/export"
    uploads.select("line").write.text(folder)
    from_files = tsv_readings(read_tsv_lines(spark, folder))
    assert bag(from_files) == bag(parsed_readings(uploads).drop("file_name", "line_no"))
