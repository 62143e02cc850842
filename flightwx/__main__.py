"""Command line: list the reports, run one over a folder of stored tables, or run a scheduled
file job.

    python -m flightwx list
    python -m flightwx run delay_by_weather --tables /data/tables --show 20
    python -m flightwx run flight_weather --tables /data/tables --out /data/marts/fw --format parquet
    python -m flightwx job clean-flights --landing /land/flights --target /wh/clean \\
        --checkpoint /ckpt/clean --archive /land/flights_done

The session comes from ``SparkSession.builder`` (configure it with ``spark-submit`` or
``SPARK_*`` settings as usual); ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightwx.plans import model_jobs, payload_jobs, reports, table_jobs
from flightwx.sources import files
from flightwx.streaming import jobs


def report_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report function of the form ``f(spark, root, ...)`` by its name."""
    out = {}
    for module in (reports, model_jobs, payload_jobs, table_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return dict(sorted(out.items()))


FILE_JOBS = {
    "ingest-flights": ("flights", "ingest"),
    "ingest-forecasts": ("forecasts", "ingest"),
    "clean-flights": ("flights", "runs"),
    "consolidate-forecasts": ("forecasts", "runs"),
}


def _run_file_job(spark: SparkSession, args: argparse.Namespace) -> None:
    feed, kind = FILE_JOBS[args.job]
    read = files.stream_flights if feed == "flights" else files.stream_forecasts
    stream, archive = read(spark, args.landing), (args.landing, args.archive) if args.archive else None
    if kind == "ingest":
        jobs.ingest_files(stream, args.target, args.checkpoint, archive)
    elif feed == "flights":
        jobs.incremental_flights(stream, args.target, args.checkpoint, archive)
    else:
        jobs.incremental_forecasts(stream, args.target, args.checkpoint, archive)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightwx", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report over a folder of stored tables")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding the stored tables")
    run.add_argument("--out", help="write the result to this new path (an existing path is refused)")
    run.add_argument("--append", help="add the result to the table at this path")
    run.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    job = sub.add_parser("job", help="run a scheduled file job once over newly landed files")
    job.add_argument("job", choices=sorted(FILE_JOBS))
    job.add_argument("--landing", required=True)
    job.add_argument("--target", required=True)
    job.add_argument("--checkpoint", required=True)
    job.add_argument("--archive", help="move consumed files here once committed")
    args = parser.parse_args(argv)

    catalog = report_catalog()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0

    existing = SparkSession.getActiveSession()
    spark = SparkSession.builder.appName(f"flightwx-{args.command}").getOrCreate()
    try:
        if args.command == "job":
            _run_file_job(spark, args)
            return 0
        if args.report not in catalog:
            print(f"unknown report {args.report!r}; see 'python -m flightwx list'", file=sys.stderr)
            return 2
        df = catalog[args.report](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").format(args.format).save(args.out)
        if args.append:
            files.append_table(df, args.append, args.format)
        if args.show:
            df.show(args.show, truncate=False)
        if not (args.out or args.append or args.show):
            df.write.format("noop").mode("overwrite").save()
        return 0
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
