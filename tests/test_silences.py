"""Silences of stations are the same for any split of the uploads into batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.helpers import bag
from thermograph.streaming.silences import SilenceWatch, silences_stream
from thermograph.streaming.sources import line_stream, run_until_drained

START = dt.datetime(2024, 1, 1)
WAIT = dt.timedelta(hours=720)
LINES = "file_name string, line_no int, received_at timestamp, line string"


def _by_hand(uploads):
    """``uploads``: (time, station or None) in order of arrival."""
    found = []
    for station in {s for _, s in uploads if s is not None}:
        reports = sorted({t for t, s in uploads if s == station})
        for last, resumed in zip(reports, [*reports[1:], None], strict=True):
            shown = [t for t, _ in uploads if t > last + WAIT and (resumed is None or t < resumed)]
            if shown:
                found.append((station, last, min(shown), resumed))
    return found


def _land(spark, folder, uploads, number):
    rows = [(f"f{t:%j%H}", n, t, "junk" if s is None else f"{s}\t2024\t1.5\t1.0")
            for n, (t, s) in enumerate(uploads)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/upload-{number}")


@pytest.mark.parametrize("cuts", [[], [3, 4, 7, 9], [11]])
def test_silences_after_every_restart(spark, scratch, cuts):
    def day(n, hours=0):
        return START + dt.timedelta(days=n, hours=hours)

    uploads = [(day(0), 1), (day(0), 2), (day(10), 2), (day(30), None), (day(30, 1), None), (day(35), 2),
               (day(35), 1), (day(70), 3), (day(70), 2), (day(70), 1), (day(99), 3), (day(130), None)]
    watch = SilenceWatch(f"{scratch}/watch")
    for number, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(uploads)], strict=True)):
        _land(spark, f"{scratch}/landing", uploads[start:end], number)
        stream = line_stream(spark, f"{scratch}/landing", recursive=True)
        run_until_drained(silences_stream(stream, watch, f"{scratch}/checkpoint"))
        assert bag(watch.current(spark)) == bag(_by_hand(uploads[:end]))


def test_replayed_batches_change_nothing(spark, scratch):
    rng = random.Random(3)
    uploads = sorted(((START + dt.timedelta(days=rng.randrange(400)), rng.choice([None, *range(6)]))
                      for _ in range(60)), key=lambda u: u[0])
    watch = SilenceWatch(f"{scratch}/watch")
    for number, part in enumerate([uploads[:25], uploads[25:]]):
        batch = spark.createDataFrame(part, "received_at timestamp, station_id long")
        watch.write_batch(batch, number)
        watch.write_batch(batch, number)
    assert bag(watch.current(spark)) == bag(_by_hand(uploads))
