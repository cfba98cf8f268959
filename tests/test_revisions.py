"""Revised uploads are found as a plain comparison of all pairs of files finds them."""

from __future__ import annotations

import datetime as dt
import random

from tests.helpers import bag
from thermograph.schema import LINES_SCHEMA
from thermograph.sources.revisions import revised_files

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _lines(spark, files):
    """``files``: name -> (day of arrival, line texts)."""
    rows = [(name, n, START + dt.timedelta(days=day), text)
            for name, (day, texts) in files.items() for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp, line string")


def _by_hand(files):
    sets = {name: {t.removesuffix("\r") for t in texts if t.strip()} for name, (_, texts) in files.items()}
    order = sorted(files, key=lambda name: (files[name][0], name))
    found = []
    for i, name in enumerate(order):
        best = None
        for earlier in order[:i]:
            shared = len(sets[name] & sets[earlier])
            if 2 * shared > len(sets[earlier]) and (best is None or shared > best[1]):
                best = (earlier, shared)
        if best:
            found.append((name, best[0], best[1], len(sets[name]) - best[1], len(sets[best[0]]) - best[1]))
    return found


def test_changed_copied_and_extended_files(spark):
    files = {
        "a": (0, ["1", "2", "3", "4"]),
        "half": (1, ["1", "2", "8", "9"]),             # exactly half is not most
        "changed": (2, ["1", "2\r", "3", "x", "", " "]),
        "copy": (3, ["4", "3", "2", "1", "1"]),
        "superset": (4, ["1", "2", "3", "4", "5"]),
        "superset copy": (5, ["1", "2", "3", "4", "5"]),
        "part": (6, ["1", "2", "3"]),                  # held by several files; ties go to the earliest
        "blank": (7, ["", " ", "\r"]),
        "blank again": (8, ["", " ", "\r"]),
    }
    expected = [("changed", "a", 3, 1, 1), ("copy", "a", 4, 0, 0), ("superset", "a", 4, 1, 0),
                ("superset copy", "superset", 5, 0, 0), ("part", "a", 3, 0, 1)]
    assert sorted(_by_hand(files)) == sorted(expected)
    assert bag(revised_files(_lines(spark, files))) == bag(expected)


def test_random_files_match_the_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    files = {}
    for n in range(60):
        texts = [str(rng.randrange(400)) for _ in range(rng.randrange(1, 30))]
        if files and n % 3:
            base = rng.choice(list(files.values()))[1]
            texts = [t for t in base if rng.random() < 0.8] + texts[:rng.randrange(6)]
        files[f"f{rng.randrange(10**6)}"] = (rng.randrange(20), ["header", *texts])
    assert bag(revised_files(_lines(spark, files))) == bag(_by_hand(files))


def test_no_files(spark):
    assert revised_files(spark.createDataFrame([], LINES_SCHEMA)).collect() == []
