"""Command line for the scheduled jobs (``python -m rxmart`` or ``spark-submit rxmart/__main__.py``).

Commands:
    build SOURCE_DIR         nightly build: check sources, publish every dimension, fact and snapshot
    incremental SOURCE_DIR   incremental issuance load (look-back re-read, upsert, publish)
    run JOB SOURCE_DIR       run one job of :mod:`rxmart.plans.jobs` and print its rows

The warehouse root comes from ``spark.rxmart.warehouse`` or ``spark.checkpoint.dir``
(pass ``--warehouse`` to set it for this run).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rxmart.config import WAREHOUSE_CONF, apply_recommended_conf
from rxmart.plans import jobs, loads
from rxmart.plans.mart import Mart


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rxmart", description="Build and query the prescription mart.")
    parser.add_argument("--warehouse", help="shared folder for published tables")
    parser.add_argument("--rows", type=int, default=50, help="rows to print for 'run'")
    parser.add_argument("--parallel", type=int, default=loads.PARALLEL_JOBS,
                        help="independent table writes submitted at once by 'build'")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "incremental"):
        commands.add_parser(name).add_argument("source_dir", help="folder holding the source tables")
    run = commands.add_parser("run")
    run.add_argument("job", help="a job of rxmart.plans.jobs, e.g. rank_by_patients")
    run.add_argument("source_dir", help="folder holding the source tables")
    args = parser.parse_args(argv)
    if args.command == "run" and not callable(getattr(jobs, args.job, None)):
        parser.error(f"unknown job: {args.job!r}")

    spark = SparkSession.builder.appName(f"rxmart-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.warehouse:
        spark.conf.set(WAREHOUSE_CONF, args.warehouse)
    if args.command == "build":
        loads.build_mart(spark, args.source_dir, parallel=args.parallel).show(100, truncate=False)
    elif args.command == "incremental":
        out = loads.load_issuance_incremental(loads.store_for(spark), Mart(spark, args.source_dir))
        print(f"issuance rows: {out.count()}")
    else:
        getattr(jobs, args.job)(spark, args.source_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
