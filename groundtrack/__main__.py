"""Run one job over a tables folder and write its result as Parquet.

    spark-submit --py-files groundtrack.zip -m groundtrack <job> <tables_dir> <output>
    python -m groundtrack latest_positions /data/tracking /data/out/latest

``python -m groundtrack --list`` prints the job names. ``--as-of`` sets the
instant that ingest and retention jobs measure from.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundtrack.plans import (
    catalog_jobs, dashboard, dashboard_upkeep, encounter_jobs, message_jobs, orbit_jobs, position_store, stream_jobs, track_jobs)

JOB_MODULES = (dashboard, dashboard_upkeep, catalog_jobs, position_store, message_jobs, orbit_jobs, stream_jobs, track_jobs, encounter_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, tables_dir)`` function of the plans, by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr.removesuffix("_job")] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="groundtrack", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="ISO-8601 instant with offset, such as 2026-06-17T00:00:00+00:00")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(registry))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {}
    if args.as_of:
        if args.as_of.tzinfo is None:
            parser.error("--as-of needs an offset, such as +00:00")
        if "as_of" not in inspect.signature(registry[args.job]).parameters:
            parser.error(f"{args.job} takes no --as-of")
        options["as_of"] = args.as_of
    spark = spark or SparkSession.builder.appName(f"groundtrack-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir, **options).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
