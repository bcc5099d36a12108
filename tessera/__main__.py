"""Run a job from the shell.

Batch job, result written as Parquet:

    python -m tessera <module>.<job> <base_dir> <out_dir> [--conf key=value ...] [--mode overwrite]

Streaming job, running until stopped (or once over what has arrived, with --once):

    python -m tessera stream <job> --source DIR --out DIR --checkpoint DIR [--kind catalogue|ratings]
                             [--every "1 minute" | --once] [--conf key=value ...]

``<module>`` is one of the job modules in :mod:`tessera.plans` (catalogue, clean, ingredients,
sketches, lookalikes, ratings, scouting, countries, feeds, reports, models); ``<job>`` is a function taking ``(spark, base_dir)``. Streaming jobs are
those of :mod:`tessera.streaming.jobs`: brand_category_counts, caffeine_alerts, catalogue_current,
ratings_latest and feed_lines_hourly watch a folder of Parquet files; drop_ingest watches
``<source>/drops/<kind>/`` for raw drop files.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session

JOB_MODULES = ("catalogue", "clean", "ingredients", "sketches", "lookalikes", "ratings", "scouting",
               "countries", "feeds", "reports", "models")
TABLE_STREAMS = ("brand_category_counts", "caffeine_alerts", "catalogue_current", "ratings_latest",
                 "feed_lines_hourly")


def _conf(items: list[str]) -> dict[str, str]:
    return dict(item.split("=", 1) for item in items)


def run_batch(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one batch job.")
    parser.add_argument("job", help="module.job, e.g. catalogue.brand_avg_code")
    parser.add_argument("base_dir", help="folder holding the Parquet tables")
    parser.add_argument("out_dir", help="where to write the result")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    parser.add_argument("--mode", default="overwrite", help="write mode (default: overwrite)")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(".")
    if module_name not in JOB_MODULES or not job_name:
        parser.error(f"job must be <module>.<job> with module in {', '.join(JOB_MODULES)}")
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), job_name, None)
    if not callable(job) or job_name.startswith("_"):
        parser.error(f"no job {job_name!r} in tessera.plans.{module_name}")
    spark = build_session(f"tessera {args.job}", conf=_conf(args.conf))
    try:
        job(spark, args.base_dir).write.mode(args.mode).parquet(args.out_dir)
    finally:
        spark.stop()


def run_stream(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera stream", description="Run one streaming job.")
    parser.add_argument("job", choices=[*TABLE_STREAMS, "drop_ingest"])
    parser.add_argument("--source", required=True, help="folder watched for new files")
    parser.add_argument("--out", required=True, help="output table folder")
    parser.add_argument("--checkpoint", required=True, help="progress and state folder (shared storage)")
    parser.add_argument("--kind", choices=["catalogue", "ratings"], help="drop file kind (drop_ingest)")
    parser.add_argument("--every", help="micro-batch interval, e.g. '1 minute' (default: run once)")
    parser.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    if args.job == "drop_ingest" and not args.kind:
        parser.error("drop_ingest needs --kind")
    from tessera.streaming import jobs

    trigger = {"processingTime": args.every} if args.every and not args.once else jobs.AVAILABLE_NOW
    spark = build_session(f"tessera stream {args.job}", conf=_conf(args.conf))
    try:
        if args.job == "drop_ingest":
            query = jobs.start_drop_ingest(spark, args.source, args.kind, args.out, args.checkpoint,
                                           trigger, args.max_files)
        else:
            schema = spark.read.parquet(args.source).schema
            start = getattr(jobs, f"start_{args.job}")
            query = start(spark, args.source, schema, args.out, args.checkpoint, trigger, args.max_files)
        query.awaitTermination()
    finally:
        spark.stop()


def main(argv: list[str] | None = None) -> None:
    import sys

    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "stream":
        run_stream(argv[1:])
    else:
        run_batch(argv)


if __name__ == "__main__":
    main()
