"""Command line: run the daily job, publish its items, ingest new files, or any report.

Examples (``spark-submit`` accepts the same arguments after the module path)::

    python -m playmetrics daily-job --root /data/tables --out /data/runs/2024-07-01 \\
        --run-date 2024-07-01 --scope all
    python -m playmetrics publish --out /data/runs/2024-07-01 --scope all \\
        --store /data/store/v41 --new-store /data/store/v42 --rejects /data/rejects/2024-07-01
    python -m playmetrics ingest --root /data/tables --store /data/incremental \\
        --landing-root /data --archive-root /data
    python -m playmetrics deliver --root /data/tables --landing /data/landing/streams \\
        --archive /data/archived_data/streams --store /data/plays
    python -m playmetrics audit --root /data/tables --to /data/reports/audit
    python -m playmetrics report top_genres --root /data/tables --to /data/reports/top_genres

The session's checkpoint folder (``spark.checkpoint.dir``) must name shared
storage; ``--checkpoint-dir`` sets it for runs outside a cluster.
"""

from __future__ import annotations

import argparse
import logging
import sys

from playmetrics import schemas
from playmetrics.operators import files
from playmetrics.plans import analytics_reports, deliveries, jobs, kpi_reports, quality_reports
from playmetrics.plans import serving_reports
from playmetrics.plans.common import inputs
from playmetrics.session import build_session, checkpoint_root
from playmetrics.sinks.item_store import ItemStore
from playmetrics.sinks.play_store import PlayStore
from playmetrics.streaming import incremental

REPORT_MODULES = (kpi_reports, quality_reports, serving_reports, analytics_reports, jobs,
                  deliveries, incremental)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared checkpoint folder, when the session names none")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-job", help="enrich, summarise and stage one run")
    daily.add_argument("--root", required=True, help="folder of input Parquet tables")
    daily.add_argument("--out", required=True, help="output folder of this run")
    daily.add_argument("--run-date", default=None)
    daily.add_argument("--scope", choices=jobs.SCOPES, default="all")
    daily.add_argument("--gate", action="store_true",
                       help="fail unless every expected file landed with its columns")
    daily.add_argument("--landing-root", default=None,
                       help="with --gate and --archive-root: move processed stream files")
    daily.add_argument("--archive-root", default=None)
    daily.add_argument("--retries", type=int, default=0, help="with --gate: further attempts")
    daily.add_argument("--retry-delay", type=float, default=300.0, help="seconds between attempts")

    publish = sub.add_parser("publish", help="load a run's staged items into a new store")
    publish.add_argument("--out", required=True)
    publish.add_argument("--scope", choices=jobs.SCOPES, default="all")
    publish.add_argument("--store", required=True, help="current store version (Parquet)")
    publish.add_argument("--new-store", required=True, help="folder for the new version")
    publish.add_argument("--rejects", required=True, help="folder for NULL-key items")
    publish.add_argument("--loaded-at", default=None)

    ingest = sub.add_parser("ingest", help="consume new stream files, recompute touched days")
    ingest.add_argument("--root", required=True)
    ingest.add_argument("--store", required=True)
    ingest.add_argument("--run-date", default=None)
    ingest.add_argument("--landing-root", default=None,
                        help="folder the listed paths are relative to; with --archive-root, "
                             "consumed files move there after the run commits")
    ingest.add_argument("--archive-root", default=None)

    deliver = sub.add_parser("deliver", help="load the raw CSV files that have landed, then archive them")
    deliver.add_argument("--root", required=True, help="folder with the listener and track tables")
    deliver.add_argument("--landing", required=True, help="folder of landed stream files")
    deliver.add_argument("--archive", required=True)
    deliver.add_argument("--store", required=True, help="folder of the stored plays and KPIs")
    deliver.add_argument("--items", default=None, help="folder of the serving store to update")
    deliver.add_argument("--run-date", default=None)

    audit = sub.add_parser("audit", help="write all problems of the expected files, then fail if any")
    audit.add_argument("--root", required=True)
    audit.add_argument("--to", required=True)

    report = sub.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("--root", required=True)
    report.add_argument("--to", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    checkpoint_root(spark)

    if args.command == "daily-job":
        t = inputs(spark, args.root)
        if args.gate:
            archive = None
            if args.landing_root and args.archive_root:
                def archive(processed):
                    incremental.move_to_archive(spark, incremental.archive_targets(processed),
                                                args.landing_root, args.archive_root)
            jobs.with_retries(
                lambda: jobs.scheduled_run(t, args.out, args.run_date, archive=archive),
                attempts=args.retries, delay_seconds=args.retry_delay)
        else:
            jobs.kpi_job(t, args.out, args.run_date, args.scope)
    elif args.command == "publish":
        store = spark.read.schema(schemas.SERVED_ITEMS).parquet(args.store)
        jobs.publish(spark, jobs.JobOutput(args.out, args.scope), store, args.new_store,
                     args.rejects, args.loaded_at)
    elif args.command == "ingest":
        t = inputs(spark, args.root)
        log = incremental.known_log(t.ingest_log, args.store)
        plan = incremental.archive_plan(t.landing_files, log).checkpoint()
        incremental.ingest(t, t.ingest_log, args.store, run_date=args.run_date)
        if args.landing_root and args.archive_root:
            moved = incremental.move_to_archive(spark, plan, args.landing_root,
                                                args.archive_root)
            logging.getLogger("playmetrics").info("archived %d files", moved)
    elif args.command == "deliver":
        t = inputs(spark, args.root)
        deliveries.deliver(PlayStore(spark, args.store), args.landing, args.archive, t.listeners,
                           t.tracks, args.run_date, ItemStore(spark, args.items) if args.items else None)
    elif args.command == "audit":
        t = inputs(spark, args.root)
        missing = files.manifest_audit(t.file_manifest, t.landing_files)
        headers = files.header_audit(t.file_manifest, t.landing_files)
        missing.write.mode("overwrite").parquet(f"{args.to}/files")
        headers.write.mode("overwrite").parquet(f"{args.to}/headers")
        files.fail_on_rows(missing.unionByName(headers, allowMissingColumns=True), "input files not ready")
    else:
        _report(args.name)(spark, args.root).write.mode("overwrite").parquet(args.to)
    return 0


if __name__ == "__main__":
    sys.exit(main())
