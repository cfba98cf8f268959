"""Command line: run a report or the whole pipeline over a data folder.

    python -m thermograph list
    python -m thermograph report yearly_mean --data DIR [--out DIR] [--show N]
    python -m thermograph full-run --data DIR --out DIR
    python -m thermograph tsv-report --files DIR --out DIR
    python -m thermograph update-rollup --rollup DIR --lines DIR --out DIR
    python -m thermograph stream JOB --source DIR --out DIR [--once] [--interval "1 minute"]
    python -m thermograph compact JOB --out DIR

``tsv-report`` answers every yearly question from a folder of tab-separated
files, once taking every line and once only files without a bad line; the
answers and the list of accepted files go to ``--out``.

``stream`` runs a streaming job over upload files landing in ``--source``
(JOB is ingest, yearly-mean, yearly-extremes, station-peaks,
daily-arrivals or closed-days), keeping its output and checkpoint under ``--out``; it
resumes from the checkpoint after a restart.  With ``--once`` it processes
what has arrived and stops.  ``compact`` snapshots the update log of an
aggregating stream JOB under ``--out`` so later reads skip the batches it
covers; it can run while the stream runs.

``--data`` is a folder with the Parquet tables station_readings,
reading_lines and sensor_documents.  ``report`` writes the result as
Parquet to ``--out`` when given, otherwise shows its first rows.
"""

from __future__ import annotations

import argparse
import sys

from thermograph.plans.full_run import run_full_report, update_rollup
from thermograph.plans.registry import job_registry
from thermograph.plans.tsv_report import report_tsv_files
from thermograph.session import build_session, recommended_settings, table_path
from thermograph.streaming import jobs as sj
from thermograph.streaming.sinks import UpsertLog
from thermograph.streaming.sources import line_stream, run_continuously, run_until_drained

# Streaming jobs by command name: writer factory and the keys of its output.
STREAM_JOBS = {
    "ingest": (None, None),
    "closed-days": (None, None),
    "yearly-mean": (sj.yearly_mean_stream, ["year"]),
    "yearly-extremes": (sj.yearly_extremes_stream, ["year"]),
    "station-peaks": (sj.station_peaks_stream, ["year", "station_id"]),
    "daily-arrivals": (sj.daily_arrivals_stream, ["day", "file_name"]),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="thermograph")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports")
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name")
    rep.add_argument("--data", required=True)
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=20)
    full = sub.add_parser("full-run", help="ingest lines and write every report")
    full.add_argument("--data", required=True)
    full.add_argument("--out", required=True)
    tsv = sub.add_parser("tsv-report", help="answer every yearly question from tab-separated files")
    tsv.add_argument("--files", required=True)
    tsv.add_argument("--out", required=True)
    upd = sub.add_parser("update-rollup", help="fold new upload files into a stored rollup")
    upd.add_argument("--rollup", required=True)
    upd.add_argument("--lines", required=True, help="Parquet folder of new uploaded lines")
    upd.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="run a streaming job over a landing folder")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--source", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--pattern", default="*.parquet")
    stream.add_argument("--max-files", type=int)
    stream.add_argument("--interval", default="1 minute")
    stream.add_argument("--once", action="store_true")
    compact = sub.add_parser("compact", help="snapshot the update log of a streaming aggregation")
    compact.add_argument("job", choices=sorted(k for k, (_, keys) in STREAM_JOBS.items() if keys))
    compact.add_argument("--out", required=True)
    parser.add_argument("--master")
    parser.add_argument("--input-gb", type=float,
                        help="size of the input; sizes shuffle partitions and splits for it")
    args = parser.parse_args(argv)

    registry = job_registry()
    if args.command == "list":
        for name in sorted(registry):
            summary = (registry[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {summary}")
        return 0
    extra = recommended_settings(int(args.input_gb * 1024 ** 3)) if args.input_gb else None
    spark = build_session(args.master, extra_conf=extra)
    if args.command == "report":
        result = registry[args.name](spark, args.data)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "tsv-report":
        report_tsv_files(spark, args.files, args.out).write.parquet(f"{args.out.rstrip('/')}/answers")
    elif args.command == "update-rollup":
        written = update_rollup(spark, args.rollup, spark.read.parquet(args.lines), args.out)
        print(f"{written} (year, station) rows written to {args.out}")
    elif args.command == "full-run":
        lines = spark.read.parquet(table_path(args.data, "reading_lines"))
        run_full_report(spark, lines, args.out).show(truncate=False)
    elif args.command == "compact":
        _, keys = STREAM_JOBS[args.job]
        upto = UpsertLog(f"{args.out.rstrip('/')}/log", keys).compact(spark)
        print("nothing to compact" if upto is None else f"log compacted through batch {upto}")
    else:
        out = args.out.rstrip("/")
        source = line_stream(spark, args.source, args.pattern, args.max_files, recursive=True)
        if args.job == "ingest":
            writer = sj.ingest_stream(source, f"{out}/readings", f"{out}/checkpoint")
        elif args.job == "closed-days":
            writer = sj.closed_days_stream(source, f"{out}/days", f"{out}/checkpoint")
        else:
            make, keys = STREAM_JOBS[args.job]
            writer = make(source, UpsertLog(f"{out}/log", keys), f"{out}/checkpoint")
        if args.once:
            run_until_drained(writer)
        else:
            run_continuously(writer, args.interval).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
